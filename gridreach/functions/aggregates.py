"""Aggregates shared by the broadband summaries."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(
    numerator: Column, denominator: Column, *, of_nothing: float | None = None
) -> Column:
    """Return ``100 * numerator / denominator``, or ``of_nothing`` if the denominator is zero or null."""
    return F.when(denominator != 0, numerator * 100.0 / denominator).otherwise(
        of_nothing
    )


def flag_percentage(flag_col: str, *, of_nothing: float | None = math.nan) -> Column:
    """Return the percentage of a group's non-null flags that are true."""
    return percentage(F.count_if(flag_col), F.count(flag_col), of_nothing=of_nothing)


def distinct_list(column: str, separator: str = "\n") -> Column:
    """Concatenate a group's distinct non-null strings in code-point order; empty if there are none."""
    return F.array_join(F.sort_array(F.collect_set(column)), separator)
