"""Tests for selecting each drive's latest record for anomaly scoring."""

import re
from datetime import date

from platterwatch.models import anomaly
from tests.support import assert_same_rows, make_drive_df


def test_selects_entire_latest_record_without_sort_or_window(spark, monkeypatch):
    plans = []
    original_raw_readings = anomaly.raw_readings

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_raw_readings(df, *args)

    monkeypatch.setattr(anomaly, "raw_readings", capture_plan)
    latest = ("2024-01-02", "M", "1", None, 7)
    records = [
        ("2024-01-01", "M", "1", 500, 9),
        latest,
        latest,
        ("soon", "M", "1", 1, 1),
    ]
    df = make_drive_df(
        spark, "date model serial_number smart_5_raw smart_9_raw", *records
    )
    scores_df = anomaly.compute_anomaly_scores(df).select(
        "last_day", "attributes", "top_attribute", "top_raw_value"
    )
    assert_same_rows(scores_df, [(date(2024, 1, 2), 1, 9, 7)])
    assert plans and not re.search("Sort|Window", "".join(plans))
