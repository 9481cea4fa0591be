"""Profile the columns of a table. Each column is scanned once, to build either sketches or value counts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from gridreach.functions.text import text_array
from gridreach.functions.values import finite_or_null
from gridreach.operators.columns import exact_name, quoted
from gridreach.operators.rank_search import search_quantiles
from gridreach.session import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A HyperLogLog sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# SQL templates for aggregates over a column's hash and its finite numeric values.
_COUNTS = {
    "non_null": "count({hash})",
    "approx_unique": f"hll_sketch_estimate(hll_sketch_agg({{hash}}, {SKETCH_BUCKET_BITS}))",
}
_ALL_QUARTILES = f"percentile_approx({{number}}, array{tuple(QUARTILES.values())}, {PERCENTILE_ACCURACY})"
_STATISTICS = {
    "min_number": "min({number})",
    "max_number": "max({number})",
    "mean": "avg({number})",
    "std": "stddev_samp({number})",
    **{name: f"{_ALL_QUARTILES}[{index}]" for index, name in enumerate(QUARTILES)},
}


def summarize(frame: DataFrame) -> DataFrame:
    """Profile every column: nulls, range, moments, and approximate quartiles and distinct counts.

    Numeric statistics exclude NaN and infinities. Non-numeric columns report their min and max as strings.
    """
    numeric_fields, other_fields = _split_numeric_fields(frame)
    stats = (
        value_counts(frame, other_fields, "string")
        .groupBy("column_name")
        .agg(
            *_exact_counts("approx_unique"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
        )
        .selectExpr("*", *(f"double(NULL) AS {name}" for name in _STATISTICS))
    )
    if numeric_fields:
        stats = stats.unionByName(
            _sketch_columns(frame, numeric_fields, _COUNTS | _STATISTICS),
            allowMissingColumns=True,
        )
    return _build_column_profiles(
        frame.schema, stats, ["row_count", "approx_unique"]
    ).selectExpr(
        "column_name",
        "column_type",
        "row_count",
        "CAST(try_divide(100.0 * (row_count - non_null), row_count) AS DECIMAL(9, 2)) AS null_percentage",
        "min_text",
        "max_text",
        *_STATISTICS,
        "approx_unique",
    )


def approx_distinct(frame: DataFrame) -> DataFrame:
    """Return each column's approximate count of distinct non-null values, and whether it contains nulls."""
    counts = _sketch_columns(frame, frame.schema, _COUNTS)
    return counts.selectExpr(
        "column_name", "approx_unique", "non_null < row_count AS has_null"
    )


def describe(
    frame: DataFrame, read_text: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Compute exact counts for each numeric column, plus exact moments, range and quartiles of its finite values.

    If given, ``read_text`` parses each distinct value of the other columns as a number, so they are included too.
    """
    fields, other_fields = _split_numeric_fields(frame)
    raw_counts = value_counts(frame, fields, "double")
    if read_text:
        text_counts = value_counts(frame, other_fields, "string")
        fields = frame.schema.fields
        raw_counts = raw_counts.union(
            text_counts.withColumn("value", read_text(F.col("value")))
        )
    counts = checkpoint(
        raw_counts.withColumns(
            {"is_null": F.isnull("value"), "value": finite_or_null(F.col("value"))}
        )
    )

    totals = counts.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NOT NULL, count, 0)) AS value_count"),
        F.expr("sum(IF(is_null, count, 0)) AS null_count"),
        F.expr("sum(IF(value IS NULL AND NOT is_null, count, 0)) AS nonfinite_count"),
        F.expr(
            "try_divide(sum(value * count), sum(IF(value IS NOT NULL, count, 0))) AS mean"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # The totals have one row per column, so they are always small enough to broadcast.
    deviation = "IF(min_value = max_value, 0, value - mean)"
    moments = (
        counts.join(F.broadcast(totals), "column_name")
        .groupBy(totals.columns)
        .agg(
            F.expr(
                f"sqrt(try_divide(sum(count * {deviation} * {deviation}), value_count - 1)) AS std"
            )
        )
    )
    quartiles = search_quantiles(
        counts, ["column_name"], QUARTILES, interpolate=False, weight="count"
    )
    count_cols = ["value_count", "null_count", "nonfinite_count"]
    profiles = _build_column_profiles(
        fields, moments.join(quartiles, "column_name", "left"), count_cols
    )
    return profiles.select(
        "column_name", *count_cols, "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def column_totals(frame: DataFrame) -> DataFrame:
    """Return each column's type and exact control totals: row, non-null and distinct counts, and numeric sum."""
    numeric_fields, other_fields = _split_numeric_fields(frame)
    fractional_fields = [
        field for field in numeric_fields if isinstance(field.dataType, FractionalType)
    ]
    fields_by_type = {
        "double": fractional_fields,
        "bigint": [field for field in numeric_fields if field not in fractional_fields],
    }
    totals = (
        value_counts(frame, other_fields, "string")
        .groupBy("column_name")
        .agg(*_exact_counts("distinct_values"))
    )
    for data_type, fields in fields_by_type.items():
        aggregates = [
            *_exact_counts("distinct_values"),
            F.expr("sum(double(value) * count) AS numeric_sum"),
        ]
        numeric_totals = (
            value_counts(frame, fields, data_type)
            .groupBy("column_name")
            .agg(*aggregates)
        )
        totals = totals.unionByName(numeric_totals, allowMissingColumns=True)
    return _build_column_profiles(
        frame.schema, totals, ["row_count", "non_null", "distinct_values"]
    )


def value_counts(
    frame: DataFrame, fields: Sequence[StructField], data_type: str
) -> DataFrame:
    """Return the ``count`` of each ``value`` per ``column_name``, including nulls, after casting to ``data_type``."""
    casts_sql = ", ".join(
        f"CAST({quoted(field.name)} AS {data_type})" for field in fields
    )
    return (
        frame.selectExpr(f"CAST(array({casts_sql}) AS ARRAY<{data_type}>) AS values")
        .selectExpr("posexplode_outer(values) AS (place, value)")
        .filter("place IS NOT NULL")
        .groupBy("place", "value")
        .count()
        .select(_column_name_at_index(fields), "value", "count")
    )


def _split_numeric_fields(
    frame: DataFrame,
) -> tuple[list[StructField], list[StructField]]:
    numeric_fields = [
        field for field in frame.schema if isinstance(field.dataType, NumericType)
    ]
    return numeric_fields, [
        field for field in frame.schema if field not in numeric_fields
    ]


def _exact_counts(distinct_alias: str) -> list[Column]:
    """Build row, non-null and distinct count aggregates over value counts, naming the last ``distinct_alias``."""
    non_null = F.expr("sum(IF(value IS NULL, 0, count)) AS non_null")
    return [
        F.sum("count").alias("row_count"),
        non_null,
        F.count("value").alias(distinct_alias),
    ]


def _sketch_columns(
    frame: DataFrame, fields: Sequence[StructField], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Compute the same aggregates for each column in one pass, then unpivot the result to one row per column."""
    inputs, structs = [], []
    for index, field in enumerate(fields):
        # Sketch aggregates evaluate their arguments in interpreted mode, so project them first to use codegen.
        aliases = {
            placeholder: f"{placeholder}_{index}" for placeholder in ("hash", "number")
        }
        inputs += [
            f"{sql} AS {aliases[placeholder]}"
            for placeholder, sql in _hash_and_number_sql(field).items()
        ]
        aggregates = (
            f"{template.format(**aliases)} AS {stat_name}"
            for stat_name, template in agg_templates.items()
        )
        structs.append(f"struct({', '.join(aggregates)})")
    return (
        frame.selectExpr(*inputs)
        .selectExpr("count(*) AS row_count", f"array({', '.join(structs)}) AS columns")
        .selectExpr("row_count", "posexplode(columns) AS (place, figures)")
        .select(_column_name_at_index(fields), "row_count", "figures.*")
    )


def _hash_and_number_sql(field: StructField) -> dict[str, str]:
    """Build SQL for a column's ``hash`` (treating -0.0 as 0.0) and finite ``number``; each is null if undefined."""
    column = quoted(field.name)
    number = f"double({column if isinstance(field.dataType, NumericType) else 'NULL'})"
    return {
        "hash": f"IF({column} IS NULL, NULL, xxhash64({column}))",
        "number": f"IF(abs({number}) < double('inf'), {number}, NULL)",
    }


def _column_name_at_index(fields: Sequence[StructField]) -> Column:
    return F.get(text_array(map(exact_name, fields)), "place").alias("column_name")


def _build_column_profiles(
    fields: Sequence[StructField], stats: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Left join each column's name and type to its statistics, so an empty table still reports 0 in ``count_cols``."""
    types = F.get(
        text_array(field.dataType.simpleString() for field in fields), "place"
    ).alias("column_type")
    indices = stats.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    return (
        indices.select(_column_name_at_index(fields), types)
        .join(stats, "column_name", "left")
        .fillna(0, count_cols)
    )
