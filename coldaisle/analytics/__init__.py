"""Findings computed from telemetry and alerts: anomalies, forecasts, incidents and their root causes."""
