"""Drive capacity aggregates. Unresponsive drives report -1, so only positive capacities are counted."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def usual_capacity() -> Column:
    """Aggregate per-capacity counts to the mode's ``drive_days`` and ``capacity_bytes``. Ties go to the largest."""
    return expr("max(if(capacity_bytes > 0, struct(drive_days, capacity_bytes), NULL))")


def capacity_or_zero() -> Column:
    """Return the row's capacity, or 0, as a decimal, since a 64-bit sum overflows at half a million drives."""
    return expr("CAST(greatest(capacity_bytes, 0) AS DECIMAL(28, 0))")
