"""DataFrame operators that transform ingested records into rows of the drive table."""
