"""Validate the statistical, ML and approximate jobs against their defining equations and error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platterwatch.functions.smart import WARNING_COLUMNS
from platterwatch.models import failure_risk
from platterwatch.models import queries as models
from platterwatch.models.newton import Evaluation, ConvergenceError, maximize
from platterwatch.models.risk_factors import fit_model_and_vault_factors
from platterwatch.sources.tables import drive_stats
from platterwatch.streaming.queries import stream_failure_risk
from tests.support import assert_same_rows, run_sql_with_ctes

WARNING_COUNT_SQL = " + ".join(f"if({name} > 0, 1, 0)" for name in WARNING_COLUMNS)
MODEL_COUNTS_SQL = "SELECT model, count(*), count(*) FILTER (failure = 1) FROM drive_stats GROUP BY model"


def poisson_cdf(count, mean):
    return math.fsum(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(count + 1)
    )


def auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_failure_rate_intervals_are_exact_poisson_intervals(data_dir, result_of):
    rows = result_of("failure_rate_intervals")
    assert_same_rows(
        [row[:3] for row in rows], run_sql_with_ctes(data_dir, MODEL_COUNTS_SQL)
    )
    for _, days, failures, rate, lower, upper in rows:
        assert lower <= rate < upper
        assert poisson_cdf(failures, upper * days / 36500) == pytest.approx(
            0.025, abs=1e-10
        )
        if failures:
            assert poisson_cdf(failures - 1, lower * days / 36500) == pytest.approx(
                0.975, abs=1e-10
            )
        else:
            assert lower == 0


def test_spare_forecast_is_minimum_stock_meeting_service_level(data_dir, result_of):
    rows = result_of("spare_demand_forecast")
    expected_sql = """
        SELECT coalesce(datacenter, 'unknown'), model, count(*), count(*) * 90 * any_value(rate)
        FROM (SELECT *, avg(if(failure = 1, 1, 0)) OVER (PARTITION BY model) AS rate FROM dated)
        WHERE day = (SELECT max(day) FROM dated) AND failure IS DISTINCT FROM 1 GROUP BY 1, 2"""
    assert_same_rows(
        [row[:4] for row in rows], run_sql_with_ctes(data_dir, expected_sql)
    )
    for *_, mean, spares in rows:
        assert (
            poisson_cdf(spares - 1, mean) < 0.95 <= poisson_cdf(spares, mean)
            if mean
            else spares == 0
        )


def test_approx_drive_counts_are_within_tolerance_at_every_grain(data_dir, result_of):
    exact_counts_sql = """
        SELECT ['model_month', 'model', 'month', 'fleet'][grouping(model, month) + 1], model, month,
               count(*), count(DISTINCT (model, serial_number))
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM dated)
        GROUP BY CUBE (model, month) HAVING count(*) > 0"""
    exact_counts = {
        row[:4]: row[4] for row in run_sql_with_ctes(data_dir, exact_counts_sql)
    }
    rows = result_of("approx_drive_counts")
    assert_same_rows([row[:4] for row in rows], exact_counts)
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(2, 0.05 * exact_counts[row[:4]])
        for row in rows
    )


def test_approx_quantiles_are_observed_values_within_rank_error(data_dir, result_of):
    grouped_readings = run_sql_with_ctes(
        data_dir,
        "SELECT model, attribute_no, count(*), list(raw_value) FROM raw_readings GROUP BY 1, 2",
    )
    readings = {row[:3]: sorted(row[3]) for row in grouped_readings}
    rows = result_of("approx_smart_quantiles")
    assert_same_rows([row[:3] for row in rows], readings)
    for row in rows:
        assert row.raw_p50 <= row.raw_p90 <= row.raw_p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, value in enumerate(readings[row[:3]], start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * row.readings) <= 0.005 * row.readings + 1
                for rank in ranks
            ), row


def test_weibull_parameters_maximize_likelihood(data_dir, result_of):
    ages_sql = """
        SELECT model, arg_min(smart_9_raw, day) / 24 AS entry, entry + (end_day - min(day)) + 1, failed
        FROM dated JOIN lives USING (model, serial_number)
        WHERE day <= end_day AND smart_9_raw BETWEEN 0 AND 1000000 GROUP BY model, serial_number, end_day, failed"""
    lifetimes = defaultdict(list)
    for model, *lifetime in run_sql_with_ctes(data_dir, ages_sql):
        lifetimes[model].append(lifetime)
    rows = result_of("weibull_life_fit")
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (model, len(group), sum(x[2] for x in group))
            for model, group in lifetimes.items()
        ],
    )

    def log_likelihood(model, k, s):
        terms = (
            failed * (math.log(k / s) + (k - 1) * math.log(t / s))
            - (t / s) ** k
            + (e / s) ** k
            for e, t, failed in lifetimes[model]
        )
        return math.fsum(terms)

    for model, _, failures, shape, scale in rows:
        if failures < 5:
            assert shape is None and scale is None
            continue
        assert 0.2 <= shape <= 10
        for shape_factor, scale_factor in product(
            [0.5, 0.9999, 1, 1.0001, 2], repeat=2
        ):
            perturbed = log_likelihood(
                model, min(max(shape * shape_factor, 0.2), 10), scale * scale_factor
            )
            assert perturbed <= log_likelihood(model, shape, scale) + 1e-10


def test_cox_coefficients_solve_score_equations(data_dir, result_of):
    subjects_sql = """
        SELECT duration_days, failed::INT, smart_9_raw / 8760, smart_194_raw, (smart_5_raw > 0)::INT
        FROM dated JOIN lives USING (model, serial_number)
        WHERE day = first_day AND smart_9_raw BETWEEN 0 AND 1000000 AND smart_194_raw BETWEEN 1 AND 99
          AND smart_5_raw IS NOT NULL"""
    subjects = np.array(run_sql_with_ctes(data_dir, subjects_sql), float).reshape(-1, 5)
    rows = result_of("cox_hazard_ratios")
    assert [row[:3] for row in rows] == [
        (name, len(subjects), subjects[:, 1].sum())
        for name in ("age_years", "celsius", "reallocated")
    ]
    covariates = subjects[:, 2:]
    weights = np.exp(covariates @ np.log([row.hazard_ratio for row in rows]))
    score = sum(
        x[2:] - np.average(covariates, 0, weights * (subjects[:, 0] >= x[0]))
        for x in subjects
        if x[1]
    )
    assert np.abs(score).max() < 1e-7


def assert_risk_equations(rows, group_counts):
    factors = {row[:2]: row.risk_factor for row in rows}
    days = Counter()
    failures = Counter()
    exposure = Counter()
    for model, vault, group_days, group_failures in group_counts:
        for factor_key, other_key in (
            (("model", model), ("vault", vault)),
            (("vault", vault), ("model", model)),
        ):
            days[factor_key] += group_days
            failures[factor_key] += group_failures
            exposure[factor_key] += group_days * factors[other_key]
    rate = failures.total() / (days.total() or 1)
    assert_same_rows(
        rows,
        [
            (
                *key,
                days[key],
                failures[key],
                (1 + failures[key]) / (1 + rate * exposure[key]),
            )
            for key in days
        ],
    )


def test_risk_factors_satisfy_fixed_point_equations(data_dir, result_of):
    counts_sql = """
        SELECT model, vault_id, count(*), count(*) FILTER (failure = 1)
        FROM drive_stats WHERE vault_id IS NOT NULL GROUP BY 1, 2"""
    assert_risk_equations(
        result_of("model_vault_risk_factors"), run_sql_with_ctes(data_dir, counts_sql)
    )


def test_risk_factors_satisfy_fixed_point_equations_for_thousands_of_models(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 5000) AS model",
        "string(if(id % 7 = 0, pmod(hash(id), 900), id % 5000 % 900)) AS vault_id",
        "int(pmod(hash(id, 1), 100) <= id % 5000 % 9) AS failure",
    )
    counts_df = df.groupBy("model", "vault_id").agg(F.count("*"), F.sum("failure"))
    assert_risk_equations(
        fit_model_and_vault_factors(df).collect(), counts_df.collect()
    )


def test_maximize_raises_on_non_convergence():
    with pytest.raises(ConvergenceError):
        maximize(
            lambda x: Evaluation(-np.exp(-x[0]), np.exp(-x), np.exp(-x)[None]),
            np.zeros(1),
        )


def test_prior_strength_maximizes_likelihood(data_dir, result_of):
    rows = result_of("shrunk_failure_rates")
    assert_same_rows(
        [row[:3] for row in rows], run_sql_with_ctes(data_dir, MODEL_COUNTS_SQL)
    )
    rate = sum(row.failures for row in rows) / (
        sum(row.drive_days for row in rows) or 1
    )

    def log_likelihood(a):
        return math.fsum(
            math.lgamma(a + f)
            - math.lgamma(a)
            + a * math.log(a)
            - (a + f) * math.log(a + rate * n)
            for _, n, f, *_ in rows
        )

    for strength in {row.prior_strength for row in rows}:
        candidates = [
            *np.geomspace(0.1, 1000, 200),
            *np.clip([strength * 0.999, strength * 1.001], 0.1, 1000),
        ]
        assert max(map(log_likelihood, candidates)) <= log_likelihood(strength) + 1e-10
    for _, days, failures, strength, shrunk_rate in rows:
        assert shrunk_rate == pytest.approx(
            36500 * rate * (strength + failures) / (strength + rate * days)
        )


def test_health_clusters_converge_and_beat_zero_vs_nonzero_baseline(
    data_dir, result_of
):
    log_features = ", ".join(
        f"ln(1e0 + greatest({name}, 0))" for name in WARNING_COLUMNS
    )
    latest_sql = f"""
        SELECT model, serial_number, day, {log_features} FROM dated
        QUALIFY day = max(day) OVER (PARTITION BY model, serial_number)"""
    features = {row[:3]: row[3:] for row in run_sql_with_ctes(data_dir, latest_sql)}
    rows = result_of("cluster_drive_health")
    assert_same_rows([row[:3] for row in rows], features)
    num_clusters = min(5, len(set(features.values())))
    assert {row.health_group for row in rows} == set(range(num_clusters))
    assert len({(features[row[:3]], row.health_group) for row in rows}) == len(
        set(features.values())
    )
    if rows:
        points = np.array([features[row[:3]] for row in rows])
        labels = np.array([row.health_group for row in rows])
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert [row.distance for row in rows] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
        nonzero_points = points[points.any(axis=1)]
        assert (assigned_distances**2).sum() <= (
            (nonzero_points - nonzero_points.mean(axis=0)) ** 2
        ).sum()


def test_anomaly_scores_are_root_mean_square_z_scores(data_dir, result_of):
    expected_sql = """
        WITH levels AS (SELECT *, sign(raw_value) * ln(1e0 + abs(raw_value::DOUBLE)) AS level FROM raw_readings),
        departures AS (
            SELECT *, (level - avg(level) OVER alike) / greatest(stddev_pop(level) OVER alike, 0.1) AS z
            FROM levels WINDOW alike AS (PARTITION BY model, attribute_no))
        SELECT model, serial_number, day, count(z), coalesce(sqrt(avg(z * z)), 0)
        FROM (FROM dated QUALIFY day = max(day) OVER (PARTITION BY model, serial_number))
        LEFT JOIN departures USING (date, model, serial_number) GROUP BY 1, 2, 3"""
    rows = result_of("smart_anomaly_scores")
    assert_same_rows(
        [row[:5] for row in rows], run_sql_with_ctes(data_dir, expected_sql), 1e-8
    )
    rows.sort(key=lambda row: (-row.anomaly_score, row.model, row.serial_number))
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))


def test_anomaly_scores_rank_failed_drives_higher(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    failed_drives = set(
        run_sql_with_ctes(
            data_dir, "SELECT model, serial_number FROM lives WHERE failed"
        )
    )
    scores = models.smart_anomaly_scores(spark, data_dir).toPandas()
    labels = pd.Series(
        [drive in failed_drives for drive in zip(scores.model, scores.serial_number)]
    )
    assert auc(scores.anomaly_score, labels) > 0.8


def test_failure_risk_scores_all_active_drives_in_test_period(data_dir, result_of):
    expected_sql = f"""
        SELECT model, serial_number, day, coalesce(failed_day - day <= 30, false), {WARNING_COUNT_SQL}
        FROM dated JOIN lives USING (model, serial_number)
        WHERE day BETWEEN '2024-03-01' AND '2024-05-31' AND coalesce(failed_day > day, true)"""
    rows = result_of("predict_failure")
    assert_same_rows(
        [row[:5] for row in rows], run_sql_with_ctes(data_dir, expected_sql)
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_failure_risk_backtest_is_comparable_to_baseline_and_writes_auc(
    spark, sample_data, tmp_path
):
    df = drive_stats(spark, str(sample_data / "sf0.1"))
    scores = failure_risk.backtest(
        df, date(2024, 3, 1), date(2024, 5, 31), str(tmp_path / "quality")
    ).toPandas()
    aucs = {
        name: auc(scores[name], scores.fails_in_30_days)
        for name in ("risk", "warning_count")
    }
    assert aucs["risk"] >= aucs["warning_count"] - 0.02
    assert pd.read_parquet(tmp_path / "quality").set_index(
        "score"
    ).auc.to_dict() == pytest.approx(aucs, abs=1e-6)


def test_failure_risk_has_no_label_leakage_from_test_period(
    spark, sample_data, tmp_path
):
    df = drive_stats(spark, str(sample_data / "sf0.01"))
    relabeled_df = df.withColumn(
        "failure", expr("if(date > '2024-03-01', smallint(1), failure)")
    )
    test_day = date(2024, 3, 1)
    risks, relabeled_risks = (
        failure_risk.backtest(history_df, test_day, test_day, str(tmp_path / name))
        .drop("fails_in_30_days")
        .collect()
        for name, history_df in (("real", df), ("other", relabeled_df))
    )
    assert risks
    assert_same_rows(risks, relabeled_risks)


def test_days_to_failure_scores_all_warning_records_of_test_period_failures(
    data_dir, result_of
):
    expected_sql = f"""
        SELECT model, serial_number, day, failed_day - day FROM dated JOIN lives USING (model, serial_number)
        WHERE failed_day >= '2024-03-01' AND day < failed_day AND {WARNING_COUNT_SQL} > 0"""
    rows = result_of("predict_days_to_failure")
    assert_same_rows(
        [row[:4] for row in rows], run_sql_with_ctes(data_dir, expected_sql)
    )
    assert all(0 <= row.predicted_days < math.inf for row in rows)


def test_days_to_failure_beats_median_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    training_median_sql = f"""
        SELECT median(failed_day - day) FROM dated JOIN lives USING (model, serial_number)
        WHERE failed_day < '2024-03-01' AND day < failed_day AND {WARNING_COUNT_SQL} > 0"""
    [(median,)] = run_sql_with_ctes(data_dir, training_median_sql)
    result = models.predict_days_to_failure(spark, data_dir).toPandas()
    assert (result.predicted_days - result.days_left).abs().mean() < 0.9 * (
        median - result.days_left
    ).abs().mean()


def test_streaming_risk_scores_every_accepted_record(data_dir, result_of):
    rows = result_of("stream_failure_risk")
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql_with_ctes(
            data_dir,
            f"SELECT model, serial_number, day, {WARNING_COUNT_SQL} FROM dated_fed",
        ),
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_streaming_risk_auc_is_comparable_to_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    positives_sql = """
        SELECT model, serial_number, report.day
        FROM dated_fed AS report JOIN dated_fed AS later USING (model, serial_number)
        WHERE later.failure = 1 AND later.day - report.day BETWEEN 0 AND 30"""
    positives = set(run_sql_with_ctes(data_dir, positives_sql))
    scores = stream_failure_risk(spark, data_dir).toPandas()
    labels = pd.Series(
        [
            key in positives
            for key in zip(scores.model, scores.serial_number, scores.report_day)
        ]
    )
    assert auc(scores.risk, labels) >= auc(scores.warning_count, labels) - 0.02
