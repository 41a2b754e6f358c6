"""Jointly estimate the effects of drive model and vault on the failure rate.

A row's expected failure rate is the fleet rate times its model factor times its vault factor. Each factor is
(1 + failures) / (1 + expected failures given the other dimension's factors). The pseudocounts shrink the
factors of models and vaults with little data toward 1.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from platterwatch.functions.rates import exposure_count_aggs, exposure_sum_aggs
from platterwatch.models.newton import HessianOperator, Evaluation, maximize
from platterwatch.operators.joins import SizeBound, with_join_hint
from platterwatch.workspace import checkpoint


def fit_model_and_vault_factors(df: DataFrame) -> DataFrame:
    """Return one row per model and per vault with its ``risk_factor``, ignoring rows with a null ``vault_id``."""
    cells_df = checkpoint(
        df.filter("vault_id IS NOT NULL")
        .groupBy("model", "vault_id")
        .agg(*exposure_count_aggs())
    )
    fleet_rate = cells_df.selectExpr(
        "coalesce(sum(failures) / sum(drive_days), 0)"
    ).first()[0]
    cells_df = cells_df.withColumn("expected", col("drive_days") * fleet_rate)

    vault_factors_df = _solve_conditional_factors(
        cells_df, "vault_id", _fit_model_factors(cells_df), "model"
    )
    factors_by_kind = {
        "model": _solve_conditional_factors(
            cells_df, "model", vault_factors_df, "vault_id"
        ),
        "vault": vault_factors_df,
    }
    models_df, vaults_df = (
        factors_df.select(lit(kind), "*")
        for kind, factors_df in factors_by_kind.items()
    )
    return models_df.union(vaults_df).toDF(
        "kind", "subject", "drive_days", "failures", "risk_factor"
    )


def _solve_conditional_factors(
    cells_df: DataFrame, group_key: str, other_factors_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute the risk factor per ``group_key``, holding the other dimension's factors fixed."""
    joined_df = cells_df.join(
        other_factors_df.select(join_key, "risk_factor"), join_key
    )
    risk_factor = expr(
        "(1 + sum(failures)) / (1 + sum(expected * risk_factor)) AS risk_factor"
    )
    return joined_df.groupBy(group_key).agg(*exposure_sum_aggs(), risk_factor)


class _VaultState(NamedTuple):
    """A batch of vaults evaluated at given model factors.

    ``evidence`` and ``totals`` are each vault's observed and expected failures, both plus 1. ``vault``,
    ``model`` and ``share`` are each cell's vault index, model index and fraction of its vault's total.
    """

    evidence: np.ndarray
    totals: np.ndarray
    vault: np.ndarray
    model: np.ndarray
    share: np.ndarray


def _fit_model_factors(cells_df: DataFrame) -> DataFrame:
    """Fit the model factors in log space with Newton's method, solving each step by conjugate gradient.

    Most vaults are dominated by one model, so the two effects are confounded and alternating updates
    would take hundreds of passes. The vault factors are profiled out of the likelihood instead.
    Each pass collects a few values per model; neither the vaults nor the Hessian are collected to the driver.
    """
    spark = cells_df.sparkSession
    model_totals = (
        cells_df.groupBy("model").agg(F.sum("failures"), F.sum("expected")).toArrow()
    )
    observed, expected = (1.0 + model_totals[column].to_numpy() for column in (1, 2))
    model_index = pa.table(
        {"model": model_totals["model"], "model_no": np.arange(len(model_totals))}
    )
    model_index_df = with_join_hint(
        spark.createDataFrame(model_index),
        SizeBound(len(model_index), model_index.nbytes),
    )
    vaults_df = (
        cells_df.join(model_index_df, "model")
        .groupBy("vault_id")
        .agg(
            expr("1 + sum(failures) AS evidence"),
            expr("collect_list(struct(model_no, expected)) AS cells"),
        )
    )
    vaults_df = checkpoint(vaults_df.drop("vault_id"))

    def evaluate(log_factors: np.ndarray) -> Evaluation:
        factors = np.exp(np.minimum(log_factors, 100))
        penalty, fitted, coupling_diag = _sum_by_model(
            vaults_df, factors, _penalty_terms, _expected_failures, _coupling_diagonal
        )
        fitted += factors

        def matvec(vector: np.ndarray) -> np.ndarray:
            return (
                fitted * vector
                - _sum_by_model(vaults_df, factors, partial(_coupling_product, vector))[
                    0
                ]
            )

        log_likelihood = observed @ log_factors - factors.sum() - penalty.sum()
        return Evaluation(
            log_likelihood,
            observed - fitted,
            HessianOperator(fitted - coupling_diag, matvec),
        )

    factors = np.exp(maximize(evaluate, np.log(observed / expected)))
    return spark.createDataFrame(
        pa.table({"model": model_totals["model"], "risk_factor": factors})
    )


def _penalty_terms(at: _VaultState) -> np.ndarray:
    """Return each vault's log-likelihood penalty, split evenly across its cells."""
    return (at.evidence * np.log(at.totals) / np.bincount(at.vault))[at.vault]


def _expected_failures(at: _VaultState) -> np.ndarray:
    return at.evidence[at.vault] * at.share


def _coupling_diagonal(at: _VaultState) -> np.ndarray:
    return _expected_failures(at) * at.share


def _coupling_product(vector: np.ndarray, at: _VaultState) -> np.ndarray:
    return (
        _expected_failures(at)
        * np.bincount(at.vault, at.share * vector[at.model])[at.vault]
    )


def _sum_by_model(
    vaults_df: DataFrame,
    factors: np.ndarray,
    *terms: Callable[[_VaultState], np.ndarray]
) -> np.ndarray:
    """Sum the per-cell ``terms`` by model in a single pass, returning one vector per term."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(terms), len(factors)))
        for batch in batches:
            model_idx, expected = (
                column.to_numpy() for column in batch["cells"].flatten().flatten()
            )
            vault_idx = batch["cells"].value_parent_indices().to_numpy()
            rates = expected * factors[model_idx]
            vault_totals = 1 + np.bincount(vault_idx, rates)
            state = _VaultState(
                batch["evidence"].to_numpy(),
                vault_totals,
                vault_idx,
                model_idx,
                rates / vault_totals[vault_idx],
            )
            sums += [
                np.bincount(model_idx, term(state), len(factors)) for term in terms
            ]
        positions = np.flatnonzero(sums)
        yield pa.record_batch({"position": positions, "value": sums.ravel()[positions]})

    partial_sums_df = vaults_df.mapInArrow(
        sum_partition, "position bigint, value double"
    )
    positions, values = (
        partial_sums_df.groupBy("position").sum("value").toArrow().columns
    )
    totals = np.zeros((len(terms), len(factors)))
    totals.put(positions.to_numpy(), values.to_numpy())
    return totals
