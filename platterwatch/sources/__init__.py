"""Data sources: directories of CSV files and ZIP archives, and Parquet tables."""
