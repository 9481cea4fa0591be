"""Exploratory profiling of the readings: row counts, column statistics and cell IDs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.operators.cleaning import standard_number
from gridreach.operators.profile import approx_distinct, describe, summarize
from gridreach.operators.ranking import one_per_key
from gridreach.operators.readings import operator_columns, unpivot_by_operator
from gridreach.schemas import MONTH, PROVENANCE_COLUMNS, READING_KEY, measure_column
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace


def rows_in_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file, both exactly and rounded to millions. The row with a null file name is the grand total."""
    per_file = (
        load(spark, data_dir, "signal_readings")
        .groupBy("source_file")
        .agg(F.count("*").alias("row_count"))
    )
    total = per_file.selectExpr("string(NULL)", "coalesce(sum(row_count), 0)")
    return per_file.union(total).withColumn(
        "rows_million", F.round("row_count", -6) / 1e6
    )


def raw_table_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw readings into a catalog table and profile each scanner column.

    Quartiles and the distinct counts of numeric columns are approximate. All other statistics are exact.
    """
    raw_table = Workspace(spark, out_dir).database.save(
        "raw_readings", load(spark, data_dir, "signal_readings")
    )
    return summarize(raw_table.drop(*PROVENANCE_COLUMNS))


def describe_clean_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every numeric column of the readings after standard cleaning.

    Quartiles are actual column values and are not interpolated.
    """
    return describe(
        load(spark, data_dir, "signal_readings").drop(*PROVENANCE_COLUMNS, MONTH),
        read_text=standard_number,
    )


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each scanner column in a single pass."""
    return approx_distinct(
        load(spark, data_dir, "signal_readings").drop(*PROVENANCE_COLUMNS)
    )


def distinct_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct cell IDs detected for each operator."""
    readings = load(spark, data_dir, "signal_readings")
    return (
        unpivot_by_operator(readings, [], partial(operator_columns, measures=["pci"]))
        .dropna()
        .distinct()
    )


def one_reading_per_cell(
    spark: SparkSession, data_dir: str, *, operator: str = "3uk"
) -> DataFrame:
    """Deduplicate readings by an operator's cell ID, keeping one full row per ID, including null (not detected)."""
    readings = load(spark, data_dir, "signal_readings").drop("delivered_at")
    return one_per_key(readings, [measure_column("pci", operator)], READING_KEY)
