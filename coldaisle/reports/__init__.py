"""Read-only reports on the estate. Each report takes a SparkSession and a data directory."""
