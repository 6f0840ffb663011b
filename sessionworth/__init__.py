"""Session analytics and session-value prediction for e-commerce event logs, on Spark."""

__version__ = "0.1.0"
