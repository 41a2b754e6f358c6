"""Compare the shared Spark expressions with Python references on exhaustive short strings and edge cases."""

import math
import re
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from platterwatch.functions import cells
from platterwatch.functions.days import parse_calendar_day
from platterwatch.functions.poisson import poisson_mean, poisson_quantile
from tests import plain_load as plain
from tests.hostile_tables import NUMERIC_STRINGS, EDGE_CASE_DATES


def all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def assert_matches_reference(spark, texts, expression, reference_fn):
    expression = expr(expression) if isinstance(expression, str) else expression
    results = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", expression)
        .collect()
    )
    assert [
        (text, value) for text, value in results if value != reference_fn(text)
    ] == []


def test_parse_exact_integer(spark):
    edge_cases = [
        "1" + "0" * 60 + "e-60",
        "0." + "0" * 60 + "7e61",
        "1." + "0" * 60 + "1",
        "0" * 60 + "5",
        "1e-99999999999",
    ]
    boundaries = [
        "-9.223372036854775808e18",
        "9.223372036854775808e18",
        "9007199254740993.0",
        "1e2147483647",
        "1\n",
    ]
    texts = all_strings("01.e-+", 5) + NUMERIC_STRINGS + edge_cases + boundaries
    assert_matches_reference(
        spark,
        texts,
        cells.parse_exact_integer("text"),
        lambda text: plain.cast_cell(text, "bigint"),
    )


def test_trims_all_and_only_unicode_whitespace(spark):
    texts = [
        chr(code) + inner + chr(code)
        for code in [*range(0x3100), 0xFEFF]
        for inner in ("", "a b")
    ] + ["", None]
    assert_matches_reference(
        spark,
        texts,
        cells.clean_cell_array("array(text)"),
        lambda text: [plain.clean(text)],
    )
    assert_matches_reference(
        spark,
        texts,
        f"{cells.is_not_blank('text')} IS TRUE",
        lambda text: bool(plain.clean(text)),
    )


def test_trims_whitespace_in_every_cell_of_record(spark):
    def reference_fn(text):
        return [plain.clean(cell) for cell in text.split(",")]

    assert_matches_reference(
        spark,
        all_strings("a |,\xa0", 5),
        cells.clean_cell_array("split(text, ',')"),
        reference_fn,
    )


def test_split_csv_records_and_cells(spark):
    records_sql = f"transform({cells.split_csv_records('text')}, record -> {cells.split_csv_cells('record')})"
    parsed_sql = (
        f"if(exists({records_sql}, record -> record IS NULL), NULL, {records_sql})"
    )
    texts = [*all_strings('a,"\n', 6), '"' + 'a""' * 100_000 + '",' + '"",' * 100_000]
    assert_matches_reference(
        spark, texts, parsed_sql, lambda text: plain.parse_csv(text.encode())
    )


def test_text_literal_round_trips_special_characters(spark):
    texts = ["", "it's", "\\", "${x}", "é\0"]
    assert spark.range(1).selectExpr(*map(cells.text_literal, texts)).first() == tuple(
        texts
    )


def test_parse_calendar_day(spark):
    def reference_fn(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    date_parts = product(
        ["0000", "0001", "1582", "1900", "2024", "9999", "+024"],
        ["00", "2", "02", "10", "13"],
        ["00", "1", "1 ", "10", "29", "31"],
    )
    assert_matches_reference(
        spark,
        ["-".join(parts) for parts in date_parts] + EDGE_CASE_DATES,
        parse_calendar_day("text"),
        reference_fn,
    )


def test_poisson_confidence_limits_match_published_and_asymptotic_values(spark):
    counts_df = spark.createDataFrame([(0,), (1,), (10,), (10**9,)], "n bigint")
    limits = counts_df.select(
        poisson_mean(col("n") - 1, 0.975), poisson_mean(col("n"), 0.025)
    ).collect()
    assert [limit for row in limits[:3] for limit in row] == pytest.approx(
        [0, 3.6889, 0.0253, 5.5716, 4.7954, 18.3904], abs=1e-4
    )
    assert limits[3] == pytest.approx(
        [10**9 + sign * 1.959964 * math.sqrt(10**9) for sign in (-1, 1)], abs=3
    )


def test_poisson_quantiles(spark):
    means_df = spark.createDataFrame(
        [(0.0,), (1e-12,), (0.051,), (0.052,), (10.0,), (1e6,)], "mean double"
    )
    quantiles = means_df.select(poisson_quantile(col("mean"), 0.95)).collect()
    assert [row[0] for row in quantiles] == [0, 0, 0, 1, 15, 1001645]
