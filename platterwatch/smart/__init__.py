"""SMART attribute profiling, trends and failure prediction analysis."""
