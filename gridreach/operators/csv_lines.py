"""Parse CSV text, stored as one record per row, into typed columns.

A lines DataFrame has ``file_name``, ``line_no`` (1-based; line 1 is the header) and ``line_text``. It is parsed either
by position against a declared layout, or by the column names in each file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.functions.csv_text import (
    split_raw_fields,
    first_invalid_column,
    fits_layout,
    parse_record,
    split_fields,
)
from gridreach.functions.text import text_array
from gridreach.functions.values import parse_value
from gridreach.operators.columns import (
    collect_names,
    with_columns_no_pushdown,
    alias_with_sanitised_names,
)
from gridreach.operators.joins import join_lookup
from gridreach.schemas import ColumnTypes

LINE_KEY = ["file_name", "line_no"]


def validate_lines(lines: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Drop header lines and add a ``good`` flag that is true if the line matches the layout."""
    return lines.filter(F.col("line_no") > 1).withColumn(
        "good", fits_layout(F.col("line_text"), layout)
    )


def good_rows(validated_df: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Parse the valid lines into typed columns, preceded by ``file_name`` and ``line_no``."""
    parsed = validated_df.filter("good").select(
        *LINE_KEY, parse_record(F.col("line_text"), layout).alias("_row")
    )
    return parsed.select(*LINE_KEY, "_row.*")


def faulty_lines(validated_df: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Return the invalid lines with the first applicable ``reason`` and, for a bad value, its ``bad_column``."""
    text, fields = F.col("line_text"), F.col("fields")
    reason = (
        F.when(text == "", "blank")
        .when(fields.isNull(), "open_quote")
        .when(F.size(fields) != len(layout), "field_count")
        .otherwise("bad_value")
    )
    bad_column = F.when(reason == "bad_value", first_invalid_column(fields, layout))
    return (
        validated_df.filter(~F.col("good"))
        .withColumn("fields", split_raw_fields(text))
        .select(*LINE_KEY, reason.alias("reason"), bad_column.alias("bad_column"), text)
    )


def header_names(header_text: Column) -> Column:
    """Split a header line into column names, stripping any leading byte order mark."""
    return split_fields(F.regexp_replace(header_text, r"\A\uFEFF", ""))


def all_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct names from all ``header`` arrays, ordered by their earliest position."""
    names = headers.select(F.posexplode("header").alias("place", "name"))
    return collect_names(
        names.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )


def split_by_header(
    records: DataFrame,
    text_col: str,
    headers: DataFrame,
    file_key: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Split each record into ``fields`` and flag it ``complete`` if the field count matches its file's ``header``.

    Use :func:`fields_by_name` to extract ``names`` afterwards. Other columns of ``headers`` are joined to the records.
    """
    indices = F.transform(
        text_array(names), lambda name: F.array_position("header", name).cast("int") - 1
    )
    header_lookup = headers.withColumns(
        {"_width": F.array_size("header"), "_places": indices}
    ).drop("header")
    split_df = with_columns_no_pushdown(
        join_lookup(records, header_lookup, file_key, "left"),
        {"fields": split_fields(F.col(text_col))},
    )
    return split_df.withColumn(
        "complete", F.expr("coalesce(array_size(fields) = _width, false)")
    )


def fields_by_name(names: Sequence[str]) -> dict[str, Column]:
    """Map the names passed to :func:`split_by_header` to their field text; null if empty or missing from the file."""
    return {
        name: F.expr(f"nullif(get(fields, get(_places, {index})), '')")
        for index, name in enumerate(names)
    }


def union_by_header(lines: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Union files by column name, returning either a ``record`` or a ``skipped`` struct for each data line.

    A record has the layout's columns (null where a value does not match the declared type), followed by any extra
    header columns as strings. A skipped line has its ``reason`` and ``line_text``.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", header_names(F.col("line_text")).alias("header")
    )
    names = list(dict.fromkeys([*layout, *all_column_names(headers)]))
    split_df = split_by_header(
        lines.filter(F.col("line_no") > 1), "line_text", headers, ["file_name"], names
    )

    columns = {
        name: parse_value(text, layout.get(name, "string"))
        for name, text in fields_by_name(names).items()
    }
    record = F.when(
        F.col("complete"),
        F.struct(*alias_with_sanitised_names(columns, beside=LINE_KEY)),
    )
    reason = (
        F.when(F.col("fields").isNull(), "open_quote")
        .otherwise("field_count")
        .alias("reason")
    )
    skipped = F.when(~F.col("complete"), F.struct(reason, "line_text"))
    return split_df.select(*LINE_KEY, record.alias("record"), skipped.alias("skipped"))
