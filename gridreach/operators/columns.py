"""Utilities for selecting, validating and renaming columns."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gridreach.schemas import ColumnTypes

# Session config key for the maximum number of columns derived from headers or pivot values.
MAX_COLUMNS_CONF = "gridreach.maxColumns"
_DEFAULT_MAX_COLUMNS = 10_000
_EXACT_NAME_KEY = "exact_name"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def require_columns(
    df: DataFrame, names: Iterable[str], input_name: str = "The input"
) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all the named columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnsError(f"{input_name} lacks the columns {missing}.")


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression."""
    return [name for name in df.columns if re.search(pattern, name)]


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the columns of a data type or its subtypes, such as ``StringType`` or ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def exclude_and_rename(
    df: DataFrame, exclude: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns, preserving their order. Unlike Spark's own methods, this raises on a missing column."""
    renames = dict(rename or {})
    require_columns(df, [*exclude, *renames])
    return df.drop(*exclude).withColumnsRenamed(renames)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, preventing downstream filters and joins from re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which duplicates their work
    and, over chained transformations, multiplies the plan size. A generator blocks this predicate pushdown, so the
    columns are emitted by a one-row ``inline``. Filters on other columns are still pushed down to the scan.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    ).alias("_computed")
    return (
        df.select("*", computed_struct)
        .drop(*columns)
        .selectExpr("* EXCEPT (_computed)", "inline_outer(array(_computed))")
    )


def collect_names(names_df: DataFrame) -> list[str]:
    """Collect the first column of ``names_df`` for use as column names. Raise if the column limit is exceeded."""
    max_columns = int(
        names_df.sparkSession.conf.get(MAX_COLUMNS_CONF, str(_DEFAULT_MAX_COLUMNS))
    )
    names = [row[0] for row in names_df.take(max_columns + 1)]
    if len(names) > max_columns:
        raise ValueError(
            f"The data names more than {max_columns} columns. Raise {MAX_COLUMNS_CONF} if that is intended."
        )
    return names


def sanitise_column_names(
    names: Collection[str], beside: Iterable[str] = ()
) -> dict[str, str]:
    """Map names derived from data, such as CSV headers or pivot values, to valid and unique column names.

    A table cannot have an empty column name or two that differ only in case. Such names get a numeric suffix, as do
    those that collide with the existing columns in ``beside``.
    """
    used_names = {"", *(name.lower() for name in beside)}
    sanitised = {name: name for name in names}
    for name in sorted(names, key=lambda name: (name != name.lower(), name)):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        sanitised[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(sanitised[name].lower())
    return sanitised


def alias_with_sanitised_names(
    columns: Mapping[str, Column], beside: Iterable[str] = ()
) -> list[Column]:
    """Alias columns with sanitised names. :func:`exact_name` recovers the original, even after a Parquet write."""
    return [
        alias_with_exact_name(columns[name], alias, name)
        for name, alias in sanitise_column_names(columns, beside).items()
    ]


def alias_with_exact_name(column: Column, alias: str, original_name: str) -> Column:
    """Alias a column, recording ``original_name`` in its metadata if it differs from ``alias``."""
    return (
        column.alias(alias)
        if alias == original_name
        else column.alias(alias, metadata={_EXACT_NAME_KEY: original_name})
    )


def exact_name(field: StructField) -> str:
    """Return the column's original name in the source data."""
    return field.metadata.get(_EXACT_NAME_KEY, field.name)


def cast_to_layout(df: DataFrame, layout: ColumnTypes) -> list[Column]:
    """Build casts to the ``layout`` schema, matching columns by original name. Columns missing from ``df`` are null."""
    source_columns = {exact_name(field): quoted(field.name) for field in df.schema}
    return [
        F.expr(f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}")
        for name, dtype in layout.items()
    ]
