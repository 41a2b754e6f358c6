"""Tests for reports on small drive histories with hand-computed expected results."""

import math
from datetime import date, timedelta

from platterwatch.audits.history import find_model_name_variants
from platterwatch.fleet.placement import replacement_chains, slot_replacements
from platterwatch.reliability.comparison import detect_rate_change_points
from platterwatch.reliability.survival import log_rank
from tests.support import assert_same_rows, make_drive_df


def single_slot_history(spark):
    """Build a slot history: A fails on day 2 but reports on day 3, B runs days 5-6, C starts on day 8, fails on 9."""
    reports = [
        (1, "A", 0),
        (2, "A", 1),
        (3, "A", 0),
        (5, "B", 0),
        (6, "B", 0),
        (8, "C", 0),
        (9, "C", 1),
    ]
    rows = [
        (f"2024-01-0{day}", "M", serial, failure, "v", "p", "1")
        for day, serial, failure in reports
    ]
    other_slot_row = ("2024-01-04", "M", "D", 0, "v", "p", "2")
    return make_drive_df(
        spark,
        "date model serial_number failure vault_id pod_id pod_slot_num",
        *rows,
        other_slot_row,
    )


def test_replacement_is_next_distinct_drive_in_slot(spark):
    assert_same_rows(
        slot_replacements(single_slot_history(spark)),
        [
            ("M", "A", date(2024, 1, 2), "v", "M", "B", 3),
            ("M", "C", date(2024, 1, 9), "v", None, None, None),
        ],
    )


def test_replacement_chain_counts_predecessors_and_their_failures(spark):
    assert_same_rows(
        replacement_chains(single_slot_history(spark)).drop("model", "origin_model"),
        [("A", "A", 0, 0), ("B", "A", 1, 1), ("C", "A", 2, 1), ("D", "D", 0, 0)],
    )


def test_log_rank_weights_each_failure_by_risk_set(spark):
    # Four drives are at risk at the day-1 failure and two at the day-3 failure. The year 0024 is a deliberate typo.
    df = make_drive_df(
        spark,
        "date model serial_number failure",
        ("2024-01-01", "A", "1", 1),
        ("2024-01-01", "A", "2", 0),
        ("2024-01-03", "A", "2", 1),
        ("0024-01-01", "B", "3", 0),
        ("2024-01-01", "B", "3", 0),
        ("2024-01-01", "C", "4", 0),
    )
    assert_same_rows(
        log_rank(df),
        [
            ("A", 2, 1 / 2 + 1 / 2, 1 / 4 + 1 / 4, 2.0),
            ("B", 0, 1 / 4 + 1 / 2, 3 / 16 + 1 / 4, 9 / 7),
            ("C", 0, 1 / 4, 3 / 16, 1 / 3),
        ],
    )


def test_names_that_differ_in_unicode_form_case_or_spacing_are_variants(spark):
    composed = "D\N{LATIN SMALL LETTER I WITH DIAERESIS}sk"
    decomposed = "Di\N{COMBINING DIAERESIS}sk"
    zero_width_name = "AB\N{ZERO WIDTH SPACE}1"
    names = [composed, composed, decomposed, "Disk", "ab 1", zero_width_name]
    variants_df = find_model_name_variants(
        make_drive_df(
            spark, "model failure", *((name, int(name == decomposed)) for name in names)
        )
    )
    assert_same_rows(
        variants_df.select("model", "usual_name", "spellings", "merged_rate"),
        [
            (composed, composed, 2, 36500 / 3),
            (decomposed, composed, 2, 36500 / 3),
            ("ab 1", zero_width_name, 2, 0.0),
            (zero_width_name, zero_width_name, 2, 0.0),
        ],
    )


def test_change_point_is_first_failure_date_of_elevated_period(spark):
    # No failures for 35 days, then one failure every fifth day for the next 35.
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(70)]
    reports = (
        (str(day), "M", int(i >= 35 and i % 5 == 0)) for i, day in enumerate(days)
    )
    change_points_df = detect_rate_change_points(
        make_drive_df(spark, "date model failure", *reports)
    )
    assert_same_rows(
        change_points_df, [("M", days[35], 7 * math.log(2), 0.0, 36500 * 7 / 35)]
    )
