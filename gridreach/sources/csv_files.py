"""CSV readers for typed scans, union by column name, and numbered lines and records. All read by input split."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from gridreach.functions.csv_text import ENDS_INSIDE_QUOTES
from gridreach.functions.text import text_array
from gridreach.functions.values import matches, parse_value
from gridreach.operators.columns import MissingColumnsError, alias_with_sanitised_names
from gridreach.operators.csv_lines import (
    LINE_KEY,
    all_column_names,
    fields_by_name,
    header_names,
    split_by_header,
)
from gridreach.operators.joins import broadcast_if_small
from gridreach.schemas import PROVENANCE_COLUMNS, ColumnTypes, to_ddl
from gridreach.session import checkpoint, set_default
from gridreach.storage import files

# Match CSV files recursively, with a case-insensitive extension.
CSV_GLOB = "*.[cC][sS][vV]"
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": CSV_GLOB}
# Spark always parses "NaN" and "Infinity"; also accept the spellings that Python writes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
# Sentinel start line for a record that began in an earlier split.
_EARLIER = 0
_LINES_PER_FILE = 2**40


def read_csv(
    spark: SparkSession,
    path: str,
    layout: ColumnTypes,
    *,
    multiline: bool = False,
    streaming: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, adding ``source_file`` and ``delivered_at``.

    The job fails if a header does not match ``layout`` or a value cannot be parsed. ``multiline`` makes files
    unsplittable, so batch reads should use :func:`read_csv_by_name` for values with line breaks.
    """
    base_reader = files.create_file_stream_reader(spark) if streaming else spark.read
    reader = base_reader.options(
        **_FILE_LISTING_OPTIONS,
        **_CSV_OPTIONS,
        mode="FAILFAST",
        multiLine=multiline,
        enforceSchema=False,
    )
    provenance = zip(
        PROVENANCE_COLUMNS,
        (
            files.relative_file_path(spark, path),
            F.col("_metadata.file_modification_time"),
        ),
    )
    return reader.schema(to_ddl(layout)).csv(path).withColumns(dict(provenance))


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    layout: ColumnTypes,
    *,
    required: Collection[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Union the CSV files at ``path`` by column name, allowing different headers, and add ``source_file``.

    Column names are lowercased. Columns in ``layout`` are always present and typed; all others are strings. A file
    missing a ``required`` column raises an error. If a file has no ``order`` column, values are generated that increase
    by file name and record position. The job fails if a record's field count differs from its header's or a value
    cannot be parsed as its type.
    """
    records_df, header_lines_df = read_records(spark, path)
    file_offset = F.row_number().over(Window.orderBy("file_name")) * _LINES_PER_FILE
    parsed_headers_df = header_lines_df.select(
        "file_name", header_names(F.lower("line_text")).alias("header")
    )
    headers_df = checkpoint(
        parsed_headers_df.withColumn(
            "start", F.when(~F.array_contains("header", order or ""), file_offset)
        )
    )
    _require_columns(headers_df, required, path)

    column_names = list(dict.fromkeys([*layout, *all_column_names(headers_df)]))
    parsed_df = split_by_header(
        records_df, "line_text", headers_df, ["file_name"], column_names
    )
    completeness_check = F.when(F.col("complete"), True).otherwise(
        _raise_line_error("is unlike its header")
    )

    def cast_column(name: str, raw_value: Column) -> Column:
        if (data_type := layout.get(name, "string")) == "string":
            return raw_value
        parse_error = F.when(
            raw_value.isNotNull(), _raise_line_error(f"has no {data_type} as {name}")
        )
        return F.coalesce(
            parse_value(raw_value, data_type),
            parse_error,
            F.expr("start + line_no" if name == order else "NULL"),
        )

    columns = {
        name: cast_column(name, raw_value)
        for name, raw_value in fields_by_name(column_names).items()
    }
    return parsed_df.filter(completeness_check).select(
        *alias_with_sanitised_names(columns, PROVENANCE_COLUMNS),
        F.col("file_name").alias("source_file"),
    )


def read_lines(
    spark: SparkSession, path: str, *, numbered: bool = True, streaming: bool = False
) -> DataFrame:
    """Read the CSV files under ``path`` as rows of ``file_name``, ``line_no`` and ``line_text``.

    Numbering requires a second pass. Unnumbered and streaming reads return the file ``uri`` and the ``split`` offset
    instead of ``line_no``, so that :func:`number_lines` can number each batch later.
    """
    split_lines_df = _read_split_lines(spark, path, streaming=streaming)
    return (
        number_lines(split_lines_df) if numbered and not streaming else split_lines_df
    )


def number_lines(split_lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, without shuffling them or reading a large file in one task."""
    return _number_split_lines(split_lines_df)[0]


def get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of each file's first line. Accepts numbered or unnumbered lines."""
    if "line_no" in lines_df.columns:
        return lines_df.filter("line_no = 1").select("file_name", "line_text")
    first_split_df = lines_df.filter("split = 0").withColumn(
        "id", F.monotonically_increasing_id()
    )
    return first_split_df.groupBy("file_name").agg(
        F.min_by("line_text", "id").alias("line_text")
    )


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the data records and header lines of CSV files whose quoted values may contain line breaks.

    Each record is numbered by its first line. The pass that counts lines per split also collects the few that open or
    close a quoted field, so each split's initial quote state can be derived from the preceding splits. Only multiline
    records are shuffled for reassembly. Blank lines between records are dropped.
    """
    text = F.col("line_text")
    opens_quote = matches(text, ENDS_INSIDE_QUOTES)
    stays_in_quote = matches(F.concat(F.lit('"'), text), ENDS_INSIDE_QUOTES)
    is_quote_transition = text.contains('"') & (opens_quote | ~stays_in_quote)
    transition = F.when(
        is_quote_transition,
        F.array("id", opens_quote.cast("long"), stays_in_quote.cast("long")),
    )
    lines_df, splits_df = _number_split_lines(
        _read_split_lines(spark, path, lineSep="\n"),
        F.sort_array(F.collect_list(transition)).alias("turns"),
        F.min_by(text, "id").alias("first_text"),
    )
    tagged_lines_df = lines_df.join(
        broadcast_if_small(checkpoint(_map_multiline_records(splits_df))),
        LINE_KEY,
        "left",
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"], "\n"
    )
    multiline_df = (
        tagged_lines_df.filter("first_line IS NOT NULL")
        .groupBy("file_name", "first_line")
        .agg(record_text)
    )
    records_df = (
        tagged_lines_df.filter("first_line IS NULL")
        .drop("first_line")
        .union(multiline_df)
    )

    strip_trailing_cr = {
        "line_text": F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)
    }
    header_lines_df = splits_df.filter("split = 0").select(
        "file_name", F.col("first_text").alias("line_text")
    )
    data_records_df = records_df.withColumns(strip_trailing_cr).filter(
        "line_no > 1 AND line_text != ''"
    )
    return data_records_df, header_lines_df.withColumns(strip_trailing_cr)


def _read_split_lines(
    spark: SparkSession, path: str, *, streaming: bool = False, **options: str
) -> DataFrame:
    reader = files.create_file_stream_reader(spark) if streaming else spark.read
    return (
        reader.options(**_FILE_LISTING_OPTIONS, **options)
        .text(path)
        .select(
            files.relative_file_path(spark, path).alias("file_name"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        )
    )


def _number_split_lines(
    split_lines_df: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines and a per-split summary of ``last_line``, its ``last_id`` and any ``extra_aggs``.

    The first pass counts the lines in each split. The second offsets each line's position in its split by the line
    count of the preceding splits. If the splits differ between passes, the job fails instead of misnumbering lines.
    """
    # By default, split sizes depend on the number of live executors, which may change between passes.
    spark = split_lines_df.sparkSession
    set_default(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    lines_df = split_lines_df.withColumn("id", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    splits_df = checkpoint(
        lines_df.groupBy("file_name", "split")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), *extra_aggs)
        .withColumn(
            "last_line", F.sum(F.expr("last_id - first_id + 1")).over(cumulative_window)
        )
    )
    line_no = F.when(
        F.expr("id BETWEEN first_id AND last_id"), F.expr("last_line - (last_id - id)")
    ).otherwise(
        F.raise_error("The files or their splits changed while lines were numbered.")
    )
    split_bounds_df = splits_df.select(
        "file_name", "split", "first_id", "last_id", "last_line"
    )
    joined_df = lines_df.join(
        broadcast_if_small(split_bounds_df), ["file_name", "split"], "left"
    )
    return (
        joined_df.select("file_name", line_no.alias("line_no"), "line_text"),
        splits_df,
    )


def _map_multiline_records(splits_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``."""
    transitions = F.expr(
        "transform(turns, turn -> array(last_line - (last_id - turn[0]), turn[1], turn[2]))"
    )
    end_states = (
        F.element_at(
            _find_record_spans(transitions, F.lit(start_line).cast("long")), -1
        )[0]
        for start_line in (None, _EARLIER)
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_state_sql = f"""aggregate(earlier, bigint(NULL), (first, ends) ->
                      CASE WHEN first IS NULL THEN ends[0] WHEN ends[1] = {_EARLIER} THEN first ELSE ends[1] END)"""
    transition_splits_df = splits_df.filter(F.size("turns") > 0)
    start_states_df = (
        transition_splits_df.select(
            "file_name", "split", F.array(*end_states).alias("ends")
        )
        .withColumn("earlier", F.collect_list("ends").over(preceding_window))
        .select("file_name", "split", F.expr(start_state_sql).alias("open_since"))
    )
    return (
        transition_splits_df.join(start_states_df, ["file_name", "split"])
        .select(
            "file_name",
            F.explode(_find_record_spans(transitions, F.col("open_since"))).alias(
                "span"
            ),
        )
        .selectExpr(
            "file_name",
            "explode(sequence(span[0], span[1])) AS line_no",
            "span[0] AS first_line",
        )
    )


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _find_record_spans(turns: pa.Array, open_since: pa.Array) -> pa.Array:
    """Return the first and last line numbers of each multiline record that ends in a split.

    ``turns`` holds the split's quote transitions, and ``open_since`` the start line of any record continued from an
    earlier split. A final span holds the start line of any record still open at the end of the split.
    """

    def find_spans(transitions: list[list[int]], start_line: int | None) -> list[tuple]:
        spans = []
        for line_no, opens_quote, stays_in_quote in transitions:
            if start_line is None:
                start_line = line_no if opens_quote else None
            elif not stays_in_quote:
                spans.append((start_line, line_no))
                start_line = None
        return [*spans, (start_line, None)]

    return pa.array(
        map(find_spans, turns.to_pylist(), open_since.to_pylist()),
        pa.list_(pa.list_(pa.int64())),
    )


def _raise_line_error(reason: str) -> Column:
    return F.raise_error(
        F.format_string("Line %s of %s %s.", "line_no", "file_name", F.lit(reason))
    )


def _require_columns(
    headers_df: DataFrame, required: Collection[str], path: str
) -> None:
    missing = F.array_except(
        text_array(required), F.coalesce("header", text_array([]))
    ).alias("missing")
    least_complete_file = (
        headers_df.select("file_name", missing)
        .orderBy(F.size("missing").desc(), "file_name")
        .first()
    )
    if least_complete_file is None:
        raise FileNotFoundError(f"There are no CSV files in {path}.")
    if least_complete_file.missing:
        raise MissingColumnsError(
            f"The file {least_complete_file.file_name} lacks the columns {least_complete_file.missing}."
        )
