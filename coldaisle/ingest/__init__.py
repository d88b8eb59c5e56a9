"""Ingestion: validate, normalize, publish by topic and audit incoming requests and landing zone files."""
