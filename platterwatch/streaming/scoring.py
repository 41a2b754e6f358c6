"""Score incoming reports with a saved failure risk model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import warning_count
from platterwatch.models.failure_risk import RISK_INPUT_COLUMNS, RiskModel
from platterwatch.schema import DRIVE_KEY, KEY
from platterwatch.streaming.job import StreamJob
from platterwatch.streaming.ledger import Changelog


class RiskScores(StreamJob):
    """An append-only log of failure risk scores for reports with a valid date. Duplicate reports are skipped."""

    def __init__(self, spark: SparkSession, folder: str, model_location: str):
        super().__init__(spark, folder)
        self._model = RiskModel.load(model_location)
        self._scores = Changelog(
            spark,
            f"{self.folder}/scores",
            ["day date", "warning_count int", "risk double"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reports_df = select_dated_rows(
            stream_df,
            "load_seq",
            *KEY,
            *RISK_INPUT_COLUMNS,
            warning_count().alias("warning_count"),
        )
        return self._model.score(reports_df).drop(*RISK_INPUT_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.record(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._scores.counted().select(
            *DRIVE_KEY, col("day").alias("report_day"), "warning_count", "risk"
        )
