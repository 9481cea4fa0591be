"""Prediction of whether a premises without gigabit is upgraded by the next release.

The model is a logistic regression on a few categorical features from the earlier release. Spark aggregates the premises
into counts for a bounded number of feature combinations, and the weights are fitted to those counts. Neighbours are
upgraded together, so folds are grouped by postcode to prevent leakage. Each is scored by a model fitted on the others.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.joins import join_lookup
from gridreach.operators.premises import get_latest_rows
from gridreach.schemas import FLAGS, RELEASE_2024, RELEASE_2025, STATUS, STATUS_COLUMNS
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

FOLDS = 10

_PLAN_FLAGS = [flag for flag in FLAGS if flag != "current_gigabit"]
# Each feature is encoded as an integer below _LEVELS, with 0 for "unknown".
_LEVELS = 6
_FEATURES = [
    f"coalesce(array_position(array({', '.join(map(repr, STATUS_COLUMNS))}), {STATUS}), 0)",
    *(f"coalesce(1 + int({flag}), 0)" for flag in _PLAN_FLAGS),
    "coalesce(1 + ceil(4 * neighbours_served), 0)",
]
_RIDGE_PENALTY = 4.0
_NEWTON_STEPS = 12


def gigabit_upgrade_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each unserved 2024 premises has gigabit by 2025, and report the held-out ROC AUC.

    ``upgraded`` is the observed outcome, or null if unknown. ``probability`` uses only features available in 2024.
    """
    earlier_df, later_df = (
        load(spark, data_dir, release.dataset)
        for release in (RELEASE_2024, RELEASE_2025)
    )
    scored_df, auc = score_upgrades(earlier_df, later_df)
    Workspace(spark, out_dir).report("held_out", {"area_under_roc": auc})
    return scored_df


def score_upgrades(
    earlier_df: DataFrame, later_df: DataFrame, num_folds: int = FOLDS
) -> tuple[DataFrame, float | None]:
    """Return each unserved premises' ``upgraded`` label and ``probability``, and the held-out ROC AUC."""
    examples = checkpoint(_build_examples(earlier_df, later_df, num_folds))
    fold_ids, design_matrix, upgrade_counts, labelled_counts = _count_outcomes(examples)
    train_masks = (fold_ids != held_out for held_out in range(num_folds))
    weights = np.array(
        [
            _fit(design_matrix[mask], upgrade_counts[mask], labelled_counts[mask])
            for mask in train_masks
        ]
    )

    score_expr = " + ".join(
        f"weights[{i * _LEVELS} + traits[{i}]]" for i in range(len(_FEATURES))
    )
    scored_df = examples.withColumn(
        "weights", F.lit(weights.tolist())[F.col("fold")]
    ).selectExpr(
        "uprn",
        "upgraded",
        f"1 / (1 + exp(-({score_expr} + element_at(weights, -1)))) AS probability",
    )
    return scored_df, area_under_roc(
        (design_matrix * weights[fold_ids]).sum(axis=1),
        upgrade_counts,
        labelled_counts - upgrade_counts,
    )


def area_under_roc(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float | None:
    """Compute ROC AUC from the positive and negative counts at each score, giving ties half weight."""
    if not positives.any() or not negatives.any():
        return None
    _, rank = np.unique(scores, return_inverse=True)
    pos_by_rank = np.bincount(rank, positives)
    neg_by_rank = np.bincount(rank, negatives)
    return float(
        pos_by_rank
        @ (neg_by_rank.cumsum() - neg_by_rank / 2)
        / (pos_by_rank.sum() * neg_by_rank.sum())
    )


def _build_examples(
    earlier_df: DataFrame, later_df: DataFrame, num_folds: int
) -> DataFrame:
    baseline_df = checkpoint(get_latest_rows(earlier_df, "postcode", STATUS, *FLAGS))
    postcode_coverage = baseline_df.groupBy("postcode").agg(
        F.expr("avg(int(current_gigabit)) AS neighbours_served")
    )
    labels_df = get_latest_rows(
        later_df, F.col("current_gigabit").alias("upgraded")
    ).drop("row_no")
    return (
        join_lookup(
            baseline_df.filter(~F.col("current_gigabit")),
            postcode_coverage.dropna(),
            ["postcode"],
            "left",
        )
        .join(labels_df, "uprn", "left")
        .selectExpr(
            "uprn",
            "upgraded",
            f"pmod(xxhash64(coalesce(postcode, string(uprn))), {num_folds}) AS fold",
            f"array({', '.join(_FEATURES)}) AS traits",
        )
    )


def _count_outcomes(examples: DataFrame) -> tuple[np.ndarray, ...]:
    """Count outcomes per fold and feature combination.

    Returns the fold ids, the one-hot design matrix with an intercept, the upgrade counts and the labelled row counts.
    """
    counts = examples.groupBy("fold", "traits").agg(
        F.count_if("upgraded"), F.count("upgraded")
    )
    combinations = sorted(counts.collect())
    fold_ids, features, upgrade_counts, labelled_counts = (
        np.array([row[name] for row in combinations], int) for name in counts.columns
    )
    one_hot = np.eye(_LEVELS)[features].reshape(len(fold_ids), len(_FEATURES) * _LEVELS)
    return (
        fold_ids,
        np.column_stack([one_hot, np.ones(len(fold_ids))]),
        upgrade_counts,
        labelled_counts,
    )


def _fit(
    design_matrix: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to binomial counts using Newton's method."""
    weights = np.zeros(design_matrix.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (trials * probs * (1 - probs)) @ design_matrix + penalty
        )
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (successes - trials * probs) - penalty @ weights
        )
    return weights
