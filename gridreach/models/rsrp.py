"""Impute rsrp, which is often missing due to malformed text, from the other measures of the same reading.

The model is a linear regression per operator. Spark aggregates the readings into Gram matrices (sums of products) in
one pass, and the small normal equations are solved from those. Folds are grouped by source file, and each fold is
predicted by a model fitted on the others, to avoid data leakage within a drive.
"""

import math
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.readings import (
    deduplicate_readings,
    operator_columns,
    unpivot_by_operator,
    valid_measures,
)
from gridreach.schemas import OPERATORS, READING_KEY, RSSI_RANGE, measure_columns
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

FOLDS = 5

_MEASURES = ("rssi", "sinr", "rsrq", "rsrp")
# Values outside this decibel range are sentinels such as -999 and are not used for training or prediction.
_PLAUSIBLE_SQL = "abs({}) < 500"
_FEATURES = [
    "1D",
    "rssi",
    *(f"IF({_PLAUSIBLE_SQL.format(name)}, {name}, 0D)" for name in ("sinr", "rsrq")),
    *(f"IF({_PLAUSIBLE_SQL.format(name)}, 0D, 1D)" for name in ("sinr", "rsrq")),
]
# Without training data, rsrp defaults to 27 dB below rssi.
_DEFAULT_WEIGHTS = np.array([-27.0, 1.0, 0.0, 0.0, 0.0, 0.0])
_RIDGE_PENALTY = 0.01


def impute_missing_rsrp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate rsrp for every reading and operator with a valid rssi, and report the RMSE on held-out files.

    Rows that have a measured rsrp get an estimate too, so that the two can be compared.
    """
    estimates_df, rmse_by_operator = estimate_rsrp(
        load(spark, data_dir, "signal_readings")
    )
    Workspace(spark, out_dir).report("held_out_rmse", rmse_by_operator)
    return estimates_df


def estimate_rsrp(
    readings_df: DataFrame, folds: int = FOLDS
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return ``rsrp`` and ``predicted_rsrp`` per reading and operator, and each operator's held-out RMSE in dB."""
    if folds < 2:
        raise ValueError("Holding files out takes at least two folds.")
    deduplicated_df = deduplicate_readings(
        readings_df.select(
            *READING_KEY, *valid_measures(readings_df, measure_columns(*_MEASURES))
        )
    )
    unpivoted_df = unpivot_by_operator(
        checkpoint(deduplicated_df),
        READING_KEY,
        lambda operator: {
            "place": F.lit(OPERATORS.index(operator)),
            **operator_columns(operator, _MEASURES),
        },
    ).filter(F.col("rssi").between(*RSSI_RANGE))

    fold_col, train_grams, eval_grams = _fold_sums(
        unpivoted_df.filter("rsrp IS NOT NULL"), folds
    )
    weights = np.array(
        [
            _fit_excluding_fold(train_grams, held_out_fold)
            for held_out_fold in range(folds)
        ]
    )
    weights_col = F.lit(weights.reshape(-1, len(_FEATURES)).tolist())[
        fold_col * len(OPERATORS) + F.col("place")
    ]
    prediction_sql = " + ".join(
        f"weights[{i}] * {feature}" for i, feature in enumerate(_FEATURES)
    )
    estimates_df = unpivoted_df.withColumn("weights", weights_col).selectExpr(
        *READING_KEY, "operator", "rsrp", f"{prediction_sql} AS predicted_rsrp"
    )
    return estimates_df, {
        operator: _cross_validation_rmse(eval_grams[:, i], weights[:, i])
        for i, operator in enumerate(OPERATORS)
    }


def _fold_sums(
    labelled_df: DataFrame, folds: int
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return the fold assignment column and the Gram matrices of the features and label per fold and operator.

    The first array covers plausible labels only, for training. The second covers all labels, for evaluation.
    If multiple files all hash to one fold, holding it out would leave no training data, so they are rehashed with a
    new salt.
    """
    terms = [*_FEATURES, "rsrp"]
    product_sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    for salt in count():
        fold_col = F.pmod(F.xxhash64("source_file", F.lit(salt)), F.lit(folds))
        groups = (
            labelled_df.withColumn("file", F.xxhash64("source_file"))
            .groupBy(
                fold_col.alias("fold"),
                "place",
                F.expr(f"int({_PLAUSIBLE_SQL.format('rsrp')}) AS plausible"),
            )
            .agg(
                F.expr(f"array({product_sums_sql}) AS sums"),
                F.expr("array(min(file), max(file)) AS files"),
            )
            .collect()
        )
        if (
            len({group.fold for group in groups}) > 1
            or len({file_hash for group in groups for file_hash in group.files}) <= 1
        ):
            break
    grams, (row_indices, col_indices) = np.zeros(
        (2, folds, len(OPERATORS), len(terms), len(terms))
    ), np.triu_indices(len(terms))
    for group in groups:
        gram = grams[group.plausible, group.fold, group.place]
        gram[row_indices, col_indices] = gram[col_indices, row_indices] = group.sums
    return fold_col, grams[1], grams.sum(axis=0)


def _fit_excluding_fold(grams: np.ndarray, held_out_fold: int) -> list[np.ndarray]:
    """Fit each operator's weights on the remaining folds, or on all folds if those are empty.

    Weights are regularized towards the pooled model, which matters most for operators with little data.
    """
    remaining_grams = np.delete(grams, held_out_fold, axis=0)
    train_grams = (remaining_grams if remaining_grams.any() else grams).sum(axis=0)
    pooled_weights = _solve_ridge(train_grams.sum(axis=0), _DEFAULT_WEIGHTS)
    return [
        _solve_ridge(operator_gram, pooled_weights) for operator_gram in train_grams
    ]


def _solve_ridge(gram: np.ndarray, prior_weights: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(prior_weights)),
        gram[:-1, -1] + _RIDGE_PENALTY * prior_weights,
    )


def _cross_validation_rmse(grams: np.ndarray, weights: np.ndarray) -> float | None:
    """Compute the overall RMSE, evaluating each fold's weights against that fold's Gram matrix."""
    residual_coeffs = np.pad(weights, ((0, 0), (0, 1)), constant_values=-1)
    sum_squared_errors = np.einsum(
        "fi,fij,fj->", residual_coeffs, grams, residual_coeffs
    )
    row_count = grams[:, 0, 0].sum()
    return math.sqrt(max(sum_squared_errors, 0) / row_count) if row_count else None
