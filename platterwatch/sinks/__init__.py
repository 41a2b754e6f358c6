"""Data sinks: the Parquet store, relational databases, and micro-batch tables."""
