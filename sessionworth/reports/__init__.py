"""Diagnostic reports on logs, features and folds, to review before relying on a model."""
