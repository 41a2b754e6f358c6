"""Load jobs over the tables in a data directory. Each writes a store to a new location and reads the result back."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from platterwatch.operators.conform import to_typed_records
from platterwatch.operators.dedup import deduplicate_keep_first
from platterwatch.operators.packing import pack, format_smart_cells
from platterwatch.operators.validation import BAD_HEADER, get_accepted_records
from platterwatch.plans.load import LOADED, NOT_REACHED, LoadHalted, load
from platterwatch.plans.stores import make_temp_store, create_history_store
from platterwatch.schema import LEADING_COLUMNS
from platterwatch.sinks.store import REPORT_COUNTS, Store
from platterwatch.sources import tables
from platterwatch.sources.tree import restore_source_files
from platterwatch.workspace import checkpoint, new_output_location

log = logging.getLogger(__name__)

# A representative user query that joins the table with all three views.
MODEL_OVERVIEW_SQL = """
    SELECT model, drives, drive_days.drive_days, coalesce(failures.failures, 0) AS failures, annual_failure_rate
    FROM (SELECT model, count(DISTINCT serial_number) AS drives FROM drive_stats GROUP BY model) AS fleet
    JOIN drive_days USING (model)
    LEFT JOIN failures USING (model)
    LEFT JOIN failure_rates USING (model)
"""


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a new store and return its rows, with the SMART cells formatted as one string."""
    store = make_temp_store(spark)
    load(restore_source_files(spark, data_dir), store)
    return store.packed_rows().select(
        *LEADING_COLUMNS, format_smart_cells().alias("smart")
    )


def files_to_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and return each model's failure rate. The last root has not received any files yet."""
    roots = restore_source_files(spark, data_dir)
    store = make_temp_store(spark)
    load(
        [
            *sorted(roots, key=lambda root: (roots[root], root)),
            new_output_location(spark, "undelivered"),
        ],
        store,
    )
    return store.view("failure_rates")


def halt_on_bad_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode, stopping at the first invalid header, and return the outcome for every unit."""
    try:
        report = load(
            restore_source_files(spark, data_dir), make_temp_store(spark), strict=True
        )
    except LoadHalted as error:
        log.error("%s", error)
        report = error.report
    outcome_sql = f"""
        CASE WHEN status IN ('{LOADED}', '{NOT_REACHED}') THEN status
             WHEN status = '{BAD_HEADER}' THEN 'halted' ELSE 'skipped' END"""
    return report.selectExpr(
        "file_path", "member_no", f"{outcome_sql} AS outcome", "rows_inserted"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a store seeded with the history, and report on every file and archive member."""
    report = load(
        restore_source_files(spark, data_dir), create_history_store(spark, data_dir)
    )
    return report.select(
        "file_path", "member_no", "member_name", "status", *REPORT_COUNTS
    )


def live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the three views before and after appending the incoming rows, without redefining the views."""
    store = create_history_store(spark, data_dir)

    def query_views(stage: str) -> DataFrame:
        return store.sql(
            f"""
            SELECT '{stage}' AS stage, model, drive_days.drive_days, failures.failures, annual_failure_rate
            FROM drive_days LEFT JOIN failures USING (model) LEFT JOIN failure_rates USING (model)"""
        )

    before_df = checkpoint(query_views("before"))
    with store.run() as run:
        run.add(tables.incoming_stats(spark, data_dir), "load_seq")
    return before_df.union(query_views("after"))


def user_sql_over_store(
    spark: SparkSession, data_dir: str, query: str = MODEL_OVERVIEW_SQL
) -> DataFrame:
    """Reopen a history store in a new session and run a SQL query against its table and views."""
    location = create_history_store(spark, data_dir).location
    reopened_store = Store(spark.newSession(), location)
    reopened_store.publish_views()
    return reopened_store.sql(query)
