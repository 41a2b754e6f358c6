"""Parquet appends that are safe after an earlier writer has crashed."""

import secrets

from pyspark.sql import DataFrame


def append_parquet(df: DataFrame, location: str, *partition_cols: str) -> None:
    """Append rows to a Parquet directory without committing leftover output from failed jobs.

    Hadoop's committer publishes all completed task output in the pending directory for its attempt ID,
    and Spark always uses ID 0. Output from a killed job would be committed along with the retry's,
    creating duplicates, so each write uses a random attempt ID.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )
    writer.partitionBy(*partition_cols).mode("append").parquet(location)
