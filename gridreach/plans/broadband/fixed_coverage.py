"""Fixed broadband coverage by postcode, loaded from per-area CSV files with differing headers."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.aggregates import flag_percentage
from gridreach.operators.columns import sanitise_column_names
from gridreach.operators.csv_lines import LINE_KEY, union_by_header
from gridreach.operators.premises import get_latest_rows
from gridreach.plans.broadband.lookups import (
    join_authority_postcodes,
    store_authority_postcodes,
)
from gridreach.regions import REGION_AUTHORITY, REGION_POSTCODE_AREAS
from gridreach.schemas import COVERAGE_FILE_SCHEMA, RELEASE_2024
from gridreach.session import checkpoint
from gridreach.sinks.csv_export import write_csv
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

_GAP_DECIMALS = 6


def coverage_union_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all coverage files by column name into one typed table and report skipped lines.

    Missing columns and unparseable numbers become null. Footers and other lines that do not match their file's header
    are written to ``reports/skipped_lines``.
    """
    coverage = store_coverage(
        load(spark, data_dir, "coverage_lines"), Workspace(spark, out_dir)
    )
    return coverage.select(*LINE_KEY, *COVERAGE_FILE_SCHEMA)


def fixed_coverage_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    authority: str = REGION_AUTHORITY,
    areas: tuple[str, ...] = REGION_POSTCODE_AREAS,
) -> DataFrame:
    """Export fixed broadband coverage per postcode for a combined authority, using the files for ``areas``.

    Postcodes are joined to the directory by exact match and are not deduplicated. Extra source columns are included
    in the CSV export but dropped from the returned DataFrame.
    """
    workspace = Workspace(spark, out_dir)
    in_areas = reduce(
        operator.or_, (F.col("file_name").endswith(f"_{area}.csv") for area in areas)
    )
    coverage = store_coverage(
        load(spark, data_dir, "coverage_lines").filter(in_areas), workspace
    )
    directory = load(spark, data_dir, "postcode_directory")
    districts = load(spark, data_dir, "districts")
    postcodes = store_authority_postcodes(
        directory, districts, authority, workspace.database
    )

    extra_columns = [
        name
        for name in coverage.columns
        if name not in (*LINE_KEY, *COVERAGE_FILE_SCHEMA)
    ]
    renames = sanitise_column_names(
        extra_columns,
        beside=[*postcodes.columns, *COVERAGE_FILE_SCHEMA, "geo_point_2d"],
    )
    dataset = join_authority_postcodes(
        postcodes,
        coverage.drop(*LINE_KEY).withColumnsRenamed(renames),
        "postcode_space",
    )
    write_csv(dataset, workspace.export_path)
    return dataset.drop(*renames.values())


def coverage_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each postcode's gigabit percentage between the coverage files and the 2024 premises release.

    Returns one row per postcode present in both. ``gap`` is the release percentage minus the maximum in the files.
    """
    file_coverage = (
        union_by_header(load(spark, data_dir, "coverage_lines"), COVERAGE_FILE_SCHEMA)
        .groupBy(F.col("record.postcode_space").alias("postcode"))
        .agg(F.max("record.gigabit_pct").alias("coverage_pct"))
        .filter("postcode != '' AND coverage_pct IS NOT NULL")
    )
    release_coverage = (
        get_latest_rows(
            load(spark, data_dir, RELEASE_2024.dataset), "postcode", "current_gigabit"
        )
        .filter(F.col("current_gigabit").isNotNull())
        .groupBy("postcode")
        .agg(
            F.count("*").alias("premises"),
            flag_percentage("current_gigabit").alias("release_pct"),
        )
    )
    gap = F.round(F.col("release_pct") - F.col("coverage_pct"), _GAP_DECIMALS)
    return release_coverage.join(file_coverage, "postcode").withColumn("gap", gap)


def store_coverage(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Save the parsed records as one table with the union of all header columns, and report skipped lines."""
    parsed = checkpoint(union_by_header(lines, COVERAGE_FILE_SCHEMA))
    workspace.report_rows(
        "skipped_lines",
        parsed.filter("skipped IS NOT NULL").select(*LINE_KEY, "skipped.*"),
    )
    return workspace.database.save(
        "fixed_coverage", parsed.filter("skipped IS NULL").select(*LINE_KEY, "record.*")
    )
