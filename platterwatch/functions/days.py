"""Date helpers. The table stores dates as raw strings, so not every row has a valid one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    month,
    sequence,
    year,
)


def parse_calendar_day(col_name: str = "date") -> Column:
    """Parse a strict yyyy-MM-dd date in the years 0001 to 9999, returning null for anything else."""
    # The cast alone would also accept 2024-1-3 and 2024-01-03 00:00.
    return expr(
        rf"if({col_name} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', try_cast({col_name} AS DATE), NULL)"
    )


def to_year_month(day: Column) -> Column:
    """Convert a date to a yyyyMM integer such as 202407, or 0 if the date is null."""
    return coalesce(year(day) * 100 + month(day), lit(0))


def select_dated_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the parsed ``day`` and the given columns, dropping rows without a valid date."""
    # Spark inlines a plain expression into every filter that uses it. Exploding ensures the date is parsed once.
    return df.select(
        explode(array(parse_calendar_day())).alias("day"), *columns
    ).filter("day IS NOT NULL")


def latest_day(df: DataFrame) -> Column:
    """Return the latest valid date as a scalar subquery."""
    return df.select("date").distinct().select(F.max(parse_calendar_day())).scalar()


def fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Add a row of zeros for each ``day`` missing between the first and last of the daily counts.

    The input has only one row per day regardless of table size, so an unpartitioned window is safe.
    """
    next_day = lead("day").over(Window.orderBy("day"))
    date_range = sequence("day", coalesce(date_sub(next_day, 1), "day"))
    expanded_df = daily_counts.withColumn("covered", date_range).withColumn(
        "covered", explode("covered")
    )
    count_exprs = (
        f"coalesce(if(covered = day, {name}, 0), 0) AS {name}"
        for name in daily_counts.columns
        if name != "day"
    )
    return expanded_df.selectExpr("covered AS day", *count_exprs)
