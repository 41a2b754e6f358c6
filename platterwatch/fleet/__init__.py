"""Fleet operations: drive service and placement history, replacements, and spare inventory planning."""
