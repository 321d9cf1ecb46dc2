"""Data sources and sinks: landing feeds, Parquet tables and the warehouse."""
