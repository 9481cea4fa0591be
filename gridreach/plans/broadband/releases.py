"""Load, upsert and compare premises releases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.aggregates import percentage
from gridreach.functions.text import names_where
from gridreach.operators.columns import cast_to_layout, exclude_and_rename
from gridreach.operators.joins import with_group_totals
from gridreach.operators.premises import get_latest_rows
from gridreach.schemas import (
    DISTRICT_CODE,
    FLAGS,
    RELEASE_2024,
    RELEASE_2025,
    STATUS,
    Release,
)
from gridreach.sources.datasets import load
from gridreach.storage.catalog import Database
from gridreach.storage.workspace import Workspace

PREMISES_TABLE = "premises"
COVERAGE_DATE = "final_coverage_date"
COMPARED_COLUMNS = ("postcode", DISTRICT_CODE, STATUS, COVERAGE_DATE, *FLAGS)


def release_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both releases' raw CSV files into typed tables and return the union of their records.

    Columns are matched by name, extra columns are stored as strings, and multiline values are supported. Files missing
    a column required by the postcode datasets are rejected. Row counts per release go to ``reports/loaded.json``.
    """
    workspace = Workspace(spark, out_dir)
    releases = (RELEASE_2024, RELEASE_2025)
    source_dfs = [load(spark, data_dir, release.dataset) for release in releases]
    loaded_dfs, row_counts = [], {}
    for release, release_df in zip(releases, source_dfs, strict=True):
        stored = workspace.database.save(release.dataset, release_df)
        labelled = stored.select(F.lit(release.label).alias("release"), *release.layout)
        loaded_dfs.append(
            exclude_and_rename(
                labelled, ["row_no"], {release.coverage_date: COVERAGE_DATE}
            )
        )
        row_counts[release.label] = stored.count()
    workspace.report("loaded", row_counts)
    return DataFrame.unionByName(*loaded_dfs, allowMissingColumns=True)


def premises_release_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the 2024 premises, then upsert the 2025 release and soft-delete premises missing from it.

    Returns one row per premises in either release, with the first and last release it appears in and an ``active``
    flag. If the table exists from a previous run, it is used as the merge target and is not reset to 2024.
    """
    database = Workspace(spark, out_dir).database
    initial_premises = to_premises_rows(
        _load_release(spark, data_dir, RELEASE_2024), RELEASE_2024.label
    )
    database.save(PREMISES_TABLE, initial_premises, if_exists="keep")
    updates = _load_release(spark, data_dir, RELEASE_2025)
    merge_release(database, updates, RELEASE_2025.label)
    # Releases have at-least-once delivery, so the merge must be idempotent.
    merged = merge_release(database, updates, RELEASE_2025.label)
    return merged.withColumnRenamed(DISTRICT_CODE, "district_code").select(
        *(
            "uprn",
            "postcode",
            "district_code",
            STATUS,
            "current_gigabit",
            COVERAGE_DATE,
        ),
        *("supplier", "bduk_gis_supplier", "first_release", "last_release", "active"),
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the premises that were added, removed or changed between the two releases, and which columns changed.

    Compares the latest row per premises using null-safe equality. Case and whitespace are significant.
    """
    before, after = F.col("before"), F.col("after")
    differing_columns = names_where(
        {name: ~before[name].eqNullSafe(after[name]) for name in COMPARED_COLUMNS}
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(change_type == "changed", differing_columns).otherwise(
        F.array()
    )
    return (
        _join_releases(spark, data_dir, F.struct(*COMPARED_COLUMNS), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "uprn",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count premises per district and subsidy status transition, including how many gained gigabit coverage.

    Only includes premises in both releases. ``share_pct`` is relative to those with the same district and 2024 status.
    """
    group_keys = ["district_code", "status_2024"]
    transitions = (
        _join_releases(
            spark, data_dir, F.struct(DISTRICT_CODE, STATUS, "current_gigabit"), "inner"
        )
        .selectExpr(
            f"after.{DISTRICT_CODE} AS district_code",
            f"before.{STATUS} AS status_2024",
            f"after.{STATUS} AS status_2025",
            "after.current_gigabit AND NOT before.current_gigabit AS gained",
        )
        .groupBy(*group_keys, "status_2025")
        .agg(
            F.count("*").alias("premises"), F.count_if("gained").alias("gained_gigabit")
        )
    )
    share = percentage(F.col("premises"), F.col("total")).alias("share_pct")
    with_totals = with_group_totals(
        transitions, group_keys, F.sum("premises").alias("total")
    )
    return with_totals.select(
        *group_keys, "status_2025", "premises", share, "gained_gigabit"
    )


def to_premises_rows(release_df: DataFrame, label: str) -> DataFrame:
    """Return a release's latest row per premises, with the history columns initialised as for a new insert."""
    history_columns = {
        "first_release": F.lit(label),
        "last_release": F.lit(label),
        "active": F.lit(True),
    }
    return get_latest_rows(release_df).withColumns(history_columns)


def merge_release(database: Database, release_df: DataFrame, label: str) -> DataFrame:
    """Upsert the latest release into the premises table, adding any new columns to its schema.

    Matched rows are fully replaced except for ``first_release``. Premises missing from the release keep their values
    and have ``active`` set to false. The table is updated atomically.
    """
    target = database.table(PREMISES_TABLE)
    source = to_premises_rows(release_df, label)
    merged_schema = dict(target.dtypes) | dict(source.dtypes)
    old = target.select(
        "uprn", F.struct(*cast_to_layout(target, merged_schema)).alias("old")
    )
    new = source.select(
        "uprn", F.struct(*cast_to_layout(source, merged_schema)).alias("new")
    )
    upserted_row = F.col("new").withField(
        "first_release", F.least("old.first_release", "new.first_release")
    )
    inactive_row = F.col("old").withField("active", F.lit(False))
    merged = old.join(new, "uprn", "full").select(
        F.coalesce(upserted_row, inactive_row).alias("row")
    )
    return database.save(PREMISES_TABLE, merged.select("row.*"))


def _load_release(spark: SparkSession, data_dir: str, release: Release) -> DataFrame:
    """Load a release and rename its coverage date column to the standard ``COVERAGE_DATE``."""
    return exclude_and_rename(
        load(spark, data_dir, release.dataset),
        rename={release.coverage_date: COVERAGE_DATE},
    )


def _join_releases(
    spark: SparkSession, data_dir: str, row_struct: Column, how: str
) -> DataFrame:
    """Join both releases' latest rows on UPRN, selecting ``row_struct`` as ``before`` (2024) and ``after`` (2025)."""
    before = get_latest_rows(
        _load_release(spark, data_dir, RELEASE_2024), row_struct.alias("before")
    )
    after = get_latest_rows(
        _load_release(spark, data_dir, RELEASE_2025), row_struct.alias("after")
    )
    return before.drop("row_no").join(after.drop("row_no"), "uprn", how)
