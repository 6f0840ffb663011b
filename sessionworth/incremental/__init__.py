"""Incremental tables that ingest late-arriving events without reprocessing the raw log."""
