"""Telemetry queries: fleet charts, collector coverage, and retention."""
