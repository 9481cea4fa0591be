"""Unions of DataFrames with schema drift."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.functions.text import decimal_text
from gridreach.operators.columns import (
    alias_with_exact_name,
    exact_name,
    quoted,
    sanitise_column_names,
)
from gridreach.schemas import ColumnTypes

# Types that can be inferred from strings, from narrowest to widest. A column takes the widest type among its values.
INFERRED_TYPES = ("empty", "bigint", "double", "string")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")


def common_type(dtypes: Collection[str]) -> str:
    """Return the common supertype of the given types, widening from integer to double to string.

    Spark's own union instead casts strings to the numeric type, and fails on the first malformed value.
    """
    known_types = set(dtypes) - {"void", "empty"}
    if len(known_types) == 1:
        return known_types.pop()
    if not known_types or any(
        dtype.partition("(")[0] not in _NUMERIC_TYPES for dtype in known_types
    ):
        return "string"
    return (
        max(known_types, key=_INTEGER_TYPES.index)
        if known_types.issubset(_INTEGER_TYPES)
        else "double"
    )


def union_relaxed(
    dfs: Sequence[DataFrame], type_overrides: ColumnTypes | None = None
) -> DataFrame:
    """Union DataFrames by exact column name, keeping every row and column.

    Missing columns are filled with null. Each column is cast to its type in ``type_overrides``, or else its common type.
    Numbers converted to strings are formatted without scientific notation.
    """
    types_by_column = defaultdict(set)
    original_names = {}
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name].add(field.dataType.simpleString())
        original_names[field.name] = exact_name(field)
    target_types = {
        name: (type_overrides or {}).get(name) or common_type(dtypes)
        for name, dtypes in types_by_column.items()
    }
    aliases = sanitise_column_names(target_types)

    def align_schema(df: DataFrame) -> DataFrame:
        source_types = dict(df.dtypes)
        columns = (
            (_widen_column(name, source_types.get(name), target_types[name]), name)
            for name in target_types
        )
        return df.select(
            *(
                alias_with_exact_name(column, aliases[name], original_names[name])
                for column, name in columns
            )
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def _widen_column(name: str, source_type: str | None, target_type: str) -> Column:
    if target_type == "string" and source_type in ("float", "double"):
        return decimal_text(F.col(quoted(name)))
    return F.expr(f"CAST({quoted(name) if source_type else 'NULL'} AS {target_type})")
