"""Reshape the wide-format scanner readings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.functions.values import date_value, parse_measure
from gridreach.operators.columns import quoted
from gridreach.schemas import MONTH, OPERATORS, READING_KEY, measure_column


def deduplicate_readings(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate readings, computing ``aggregates`` over their duplicates. Tasks pre-aggregate before the shuffle.

    Non-key columns shuffle as one struct. ``rnum`` leads the key because file names share a prefix and sort slowly.
    """
    payload = F.struct(
        *(quoted(name) for name in readings.columns if name not in READING_KEY)
    )
    packed = readings.select(*READING_KEY, payload.alias("_others"))
    deduplicated = packed.groupBy("rnum", "source_file").agg(
        F.first("_others").alias("_others"), *aggregates
    )
    aggregate_cols = [
        name for name in deduplicated.columns if name not in packed.columns
    ]
    return deduplicated.select("*", "_others.*").selectExpr(
        *map(quoted, [*readings.columns, *aggregate_cols])
    )


def valid_measures(readings: DataFrame, names: Sequence[str]) -> list[Column]:
    """Parse the named measure columns as doubles, replacing invalid values with null."""
    return [parse_measure(readings, name).alias(name) for name in names]


def operator_columns(operator: str, measures: Sequence[str]) -> dict[str, Column]:
    """Map each measure to its column for the given operator."""
    return {measure: F.col(measure_column(measure, operator)) for measure in measures}


def reading_month() -> Column:
    """Parse a reading's ``month_year`` as a date, or null if it is invalid."""
    return date_value(F.col(MONTH))


def unpivot_by_operator(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    get_columns: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and ``operator``, with ``id_cols`` and the columns from ``get_columns``."""

    def build_operator_struct(operator: str) -> Column:
        columns = {"operator": F.lit(operator), **get_columns(operator)}
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    operator_structs = F.array(*map(build_operator_struct, OPERATORS))
    return wide_df.select(*id_cols, operator_structs.alias("_operators")).select(
        *id_cols, F.inline_outer("_operators")
    )
