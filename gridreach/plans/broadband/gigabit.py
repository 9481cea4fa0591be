"""Build and publish the per-postcode gigabit dataset from a premises release."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.aggregates import distinct_list, flag_percentage
from gridreach.functions.text import postcode_key, text_array
from gridreach.operators.columns import exclude_and_rename, quoted
from gridreach.operators.pivot import pivot_counts, pivot_values
from gridreach.operators.premises import get_latest_rows
from gridreach.plans.broadband.lookups import store_point_lookup
from gridreach.regions import REGION_DISTRICTS
from gridreach.schemas import (
    DISTRICT_CODE,
    DISTRICT_NAME,
    FLAGS,
    RELEASE_2024,
    RELEASE_2025,
    STATUS,
    STATUS_COLUMNS,
    Release,
)
from gridreach.session import checkpoint
from gridreach.sinks.csv_export import write_csv
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

_STATUS_KEYS = ["postcode", DISTRICT_CODE, DISTRICT_NAME]


def postcode_gigabit_2024(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    districts: tuple[str, ...] = REGION_DISTRICTS,
) -> DataFrame:
    """Publish gigabit coverage, funding, suppliers and subsidy status per postcode from the September 2024 release.

    All rows are counted, including duplicates and corrections. Percentages exclude null flags and are NaN if every
    value is null. A postcode that spans multiple districts produces multiple rows.
    """
    release_df = load(spark, data_dir, RELEASE_2024.dataset)
    points = load(spark, data_dir, "postcode_points")
    return publish_release(
        RELEASE_2024,
        release_df,
        points,
        Workspace(spark, out_dir),
        districts,
        "postcode_gigabit_2024",
    )


def postcode_gigabit_2025(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    districts: tuple[str, ...] = REGION_DISTRICTS,
) -> DataFrame:
    """Publish the per-postcode gigabit dataset from the January 2025 release, with suppliers by funding programme.

    Uses the same rules as the 2024 dataset and overwrites its export if given the same output directory. Empty
    strings are converted to null, as in CSV, so table and CSV inputs produce the same rows.
    """
    release_df = load(spark, data_dir, RELEASE_2025.dataset).replace("", None)
    points = load(spark, data_dir, "postcode_points")
    return publish_release(
        RELEASE_2025,
        release_df,
        points,
        Workspace(spark, out_dir),
        districts,
        "postcode_gigabit_2025",
    )


def status_pivot_dynamic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    districts: tuple[str, ...] = REGION_DISTRICTS,
) -> DataFrame:
    """Save premises counts per postcode, pivoted on the subsidy statuses found in the release.

    The pivot columns depend on the data, so they are returned as two arrays, ``statuses`` and ``counts``.
    """
    premises = load(spark, data_dir, RELEASE_2025.dataset)
    statuses = pivot_values(premises, STATUS)
    pivoted = pivot_counts(
        _filter_by_districts(premises, districts), _STATUS_KEYS, STATUS, statuses
    )
    stored = Workspace(spark, out_dir).database.save("status_counts", pivoted)
    counts = F.array(*map(quoted, stored.columns[len(_STATUS_KEYS) :])).cast(
        "array<bigint>"
    )
    return stored.select(
        *_STATUS_KEYS, text_array(statuses).alias("statuses"), counts.alias("counts")
    )


def postcode_join_audit(
    spark: SparkSession, data_dir: str, *, districts: tuple[str, ...] = REGION_DISTRICTS
) -> DataFrame:
    """Report which postcodes are dropped or duplicated by the published dataset's joins, and which can be corrected.

    Each raw postcode is classified as 'ok', 'multiplied', 'blank', 'other_district', 'repairable' (matches a known
    postcode when spaces and case are ignored) or 'unknown'.
    """
    points = load(spark, data_dir, "postcode_points")
    postcodes = (
        _filter_by_districts(load(spark, data_dir, RELEASE_2025.dataset), districts)
        .groupBy(*_STATUS_KEYS)
        .count()
        .groupBy("postcode")
        .agg(
            F.sum("count").alias("premises_rows"),
            (F.array_size(F.collect_set(DISTRICT_CODE)) * F.count("*")).alias(
                "combinations"
            ),
        )
        .withColumn("key", postcode_key(F.col("postcode")))
    )
    lookup = points.select(
        "postcode",
        F.col("admin_district_code")
        .isin(*districts)
        .eqNullSafe(True)
        .alias("published"),
    )
    outcome = F.expr(
        """CASE WHEN published THEN IF(combinations = 1, 'ok', 'multiplied')
                WHEN coalesce(postcode, '') = '' THEN 'blank'
                WHEN NOT published THEN 'other_district'
                WHEN repair IS NOT NULL THEN 'repairable'
                ELSE 'unknown' END"""
    )
    return (
        postcodes.join(lookup, "postcode", "left")
        .join(_build_postcode_corrections(points), "key", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "postcode",
            "premises_rows",
            "IF(published, combinations, 0) AS output_rows",
            "outcome",
            "IF(outcome = 'repairable', repair, NULL) AS repaired_postcode",
        )
    )


def postcode_gigabit_repaired(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    districts: tuple[str, ...] = REGION_DISTRICTS,
) -> DataFrame:
    """Return the 2025 per-postcode metrics with the issues reported by ``postcode_join_audit`` fixed.

    Keeps the latest row per premises, corrects postcode spacing and case, and returns one row per postcode.
    Premises with unmatched postcodes are excluded and counted in ``reports/unmatched_postcodes``.
    """
    premises = _filter_by_districts(
        get_latest_rows(load(spark, data_dir, RELEASE_2025.dataset)), districts
    )
    status_counts = (
        F.count_if(F.col(STATUS) == status).alias(name)
        for status, name in STATUS_COLUMNS.items()
    )
    grouped = premises.groupBy(postcode_key(F.col("postcode")).alias("key"))
    metrics = checkpoint(
        grouped.agg(
            F.count("*").alias("premises"),
            *postcode_aggregates(RELEASE_2025),
            *status_counts,
        )
    )
    corrections = _build_postcode_corrections(
        load(spark, data_dir, "postcode_points")
    ).withColumnRenamed("repair", "postcode")
    unmatched = metrics.join(corrections, "key", "left_anti").select(
        F.col("key").alias("postcode"), "premises"
    )
    Workspace(spark, out_dir).report_rows("unmatched_postcodes", unmatched)
    return corrections.join(metrics, "key").drop("key")


def publish_release(
    release: Release,
    release_df: DataFrame,
    points: DataFrame,
    workspace: Workspace,
    districts: Sequence[str],
    view_name: str,
) -> DataFrame:
    """Save a release and its summary tables, register the joined result as a temp view and export it as CSV.

    Postcode is the only join key, so a postcode that spans multiple districts fans out to one row per combination.
    """
    database = workspace.database
    stored = database.save(release.dataset, release_df)
    workspace.report("loaded", {"release": release.label, "rows": stored.count()})

    premises = _filter_by_districts(stored, districts).filter(
        F.col("postcode").isNotNull()
    )
    lookup = store_point_lookup(points, districts, database)
    metrics = premises.groupBy("postcode", DISTRICT_CODE).agg(
        *postcode_aggregates(release)
    )
    summary = database.save("postcode_summary", metrics.drop(DISTRICT_CODE))
    status_counts = database.save(
        "status_counts",
        pivot_counts(premises, _STATUS_KEYS, STATUS, list(STATUS_COLUMNS)),
    )

    joined = summary.join(lookup, "postcode").join(status_counts, "postcode")
    dataset = exclude_and_rename(joined, [DISTRICT_CODE], STATUS_COLUMNS)
    dataset.createOrReplaceTempView(view_name)
    write_csv(dataset, workspace.export_path)
    return dataset


def postcode_aggregates(release: Release) -> list[Column]:
    """Return aggregates for the coverage date range, each flag's percentage and count, and distinct name lists."""
    date_aggs = [
        F.max(release.coverage_date).alias("max_date"),
        F.min(release.coverage_date).alias("min_date"),
    ]
    flag_aggs = [
        agg_expr
        for flag in FLAGS
        for agg_expr in (
            flag_percentage(flag).alias(f"{flag}_prop"),
            F.count_if(flag).alias(f"{flag}_count"),
        )
    ]
    name_aggs = [
        distinct_list(source_column).alias(alias)
        for alias, source_column in release.name_lists.items()
    ]
    return [*date_aggs, *flag_aggs, *name_aggs]


def _build_postcode_corrections(points: DataFrame) -> DataFrame:
    """Map each normalised postcode ``key`` to its first known postcode in sort order, as ``repair``."""
    return points.groupBy(postcode_key(F.col("postcode")).alias("key")).agg(
        F.min("postcode").alias("repair")
    )


def _filter_by_districts(premises: DataFrame, districts: Sequence[str]) -> DataFrame:
    return premises.filter(F.col(DISTRICT_CODE).isin(*districts))
