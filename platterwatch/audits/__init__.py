"""Data quality checks on delivered and stored data. Loads do not validate values, so these checks find bad data."""
