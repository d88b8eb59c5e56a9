"""Data sinks: write-once Parquet tables on any Spark-supported file system."""
