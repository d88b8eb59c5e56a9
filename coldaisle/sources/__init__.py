"""Data sources: the estate's Parquet tables, landing directories and topics."""
