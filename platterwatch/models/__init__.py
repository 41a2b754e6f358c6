"""Statistical models of drive failure. Spark aggregates the rows; only parameters are collected to the driver."""
