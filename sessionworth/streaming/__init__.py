"""Structured Streaming jobs that update tables and predictions as events arrive."""
