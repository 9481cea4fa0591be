"""Pivot counts in a single aggregation.

``GroupedData.pivot`` shuffles twice, returns null for missing combinations and creates a column for null values. This
implementation shuffles once, returns 0 for missing combinations and ignores nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.operators.columns import collect_names, alias_with_sanitised_names


def pivot_values(df: DataFrame, pivot_col: str) -> list[str]:
    """Collect the distinct non-null values of a string column, in code-point order."""
    return collect_names(df.select(pivot_col).dropna().distinct().orderBy(pivot_col))


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str] | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Return row counts with one row per group and one column per value of ``pivot_col``.

    ``values`` defaults to those in the data. If ``counted`` is set, rows where that column is null are not counted.
    """
    values = pivot_values(df, pivot_col) if values is None else values
    counts = {
        value: F.count(F.when(F.col(pivot_col) == value, F.col(counted or pivot_col)))
        for value in values
    }
    return (
        df.groupBy(*keys).agg(*alias_with_sanitised_names(counts, beside=keys))
        if counts
        else df.select(*keys).distinct()
    )
