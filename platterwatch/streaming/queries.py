"""Entry points that run the streaming jobs by replaying the tables in a data directory.

Each replay delivers the full table in batches and restarts the job between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from platterwatch.models.failure_risk import RiskModel
from platterwatch.sinks.store import Store
from platterwatch.sources.discovery import find_sources
from platterwatch.sources.tables import drive_stats, incoming_stats, source_files
from platterwatch.sources.tree import restore_files
from platterwatch.streaming.alerts import SmartAlerts
from platterwatch.streaming.drives import (
    DriveStatus,
    SilentDrives,
    FailuresWithWarnings,
)
from platterwatch.streaming.loader import StreamLoader
from platterwatch.streaming.replay import split_into_batches, replay
from platterwatch.streaming.scoring import RiskScores
from platterwatch.streaming.totals import (
    ArrivalMonitor,
    DailyFleet,
    LiveFailureRates,
    MonthlySummary,
)
from platterwatch.workspace import Workspace, new_output_location


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's historical failure rate from a feed that contains duplicates and late rows."""
    return replay(
        incoming_stats(spark, data_dir),
        partial(LiveFailureRates, history=drive_stats(spark, data_dir)),
    )


def refresh_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored monthly summary in three batches, delivering the last batch twice."""
    summary = MonthlySummary(
        spark, new_output_location(spark, "job"), drive_stats(spark, data_dir)
    )
    batches = list(
        enumerate(
            split_into_batches(incoming_stats(spark, data_dir), "load_seq", waves=3)
        )
    )
    for batch_id, batch_df in [*batches, batches[-1]]:
        summary.process(batch_df, batch_id)
    return summary.result()


def stream_daily_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard table by day and datacenter, updating past days when late rows arrive."""
    return replay(incoming_stats(spark, data_dir), DailyFleet)


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly counts of duplicates, late rows and invalid dates in the feed."""
    return replay(incoming_stats(spark, data_dir), ArrivalMonitor)


def stream_drive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the latest known state of every drive."""
    return replay(incoming_stats(spark, data_dir), DriveStatus)


def stream_warned_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure in the feed to that drive's warnings from the preceding two weeks."""
    return replay(incoming_stats(spark, data_dir), FailuresWithWarnings)


def stream_silent_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reporting gaps longer than 72 hours for drives that had not failed."""
    return replay(incoming_stats(spark, data_dir), SilentDrives)


def stream_smart_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a drive's error counter reaches a new maximum."""
    return replay(incoming_stats(spark, data_dir), SmartAlerts, order="load_seq")


def stream_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical data, then score each incoming report's 30-day failure risk."""
    model_location = new_output_location(spark, "model")
    RiskModel.learn(drive_stats(spark, data_dir)).save(model_location)
    return replay(
        incoming_stats(spark, data_dir),
        partial(RiskScores, model_location=model_location),
    )
