"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridreach.models import masts, rsrp, segments, upgrades
from gridreach.plans import inventory, refresh, timing
from gridreach.plans.broadband import (
    fixed_coverage,
    gigabit,
    lookups,
    releases,
    rollout,
    subsidy,
)
from gridreach.plans.ingest import (
    archives,
    cleaning,
    drift,
    extracts,
    national,
    point_tables,
    profiles,
    scanner_files,
)
from gridreach.plans.signal import (
    drives,
    grid_analysis,
    grid_layer,
    grid_refresh,
    placement,
    places,
    samples,
    trends,
)
from gridreach.streaming import ingest, live_gigabit, monitors

_ALL_JOBS = (
    archives.archive_manifest,
    archives.archive_region_ingest,
    archives.archive_ingest_resume,
    cleaning.clean_signal_columns,
    cleaning.clean_keep_negatives,
    cleaning.cleaning_loss_audit,
    cleaning.reading_quality_report,
    cleaning.operator_readings_long,
    drift.schema_drift_report,
    drift.combine_drifting_members,
    drift.parquet_folder_combine,
    extracts.latitude_band_extract,
    extracts.source_file_extents,
    extracts.authority_box_split,
    point_tables.signal_point_table,
    point_tables.archives_to_point_table,
    profiles.rows_in_millions,
    profiles.raw_table_profile,
    profiles.describe_clean_signal,
    profiles.approx_distinct_per_column,
    profiles.distinct_cell_ids,
    profiles.one_reading_per_cell,
    scanner_files.declared_schema_box_count,
    scanner_files.declared_schema_rejects,
    scanner_files.wide_box_csv_extract,
    scanner_files.csv_region_extract,
    national.inferred_region_extracts,
    national.national_tile_store,
    drives.cell_handovers,
    drives.no_signal_stretches,
    drives.drive_summaries,
    grid_analysis.approx_grid_medians,
    grid_analysis.best_operator_per_square,
    grid_analysis.grid_zoom_levels,
    grid_analysis.weak_signal_patches,
    grid_analysis.fill_undriven_squares,
    grid_layer.grid_median_signal,
    grid_layer.grid_geojson_export,
    grid_layer.dual_operator_squares,
    grid_refresh.incremental_grid_refresh,
    placement.grid_squares_decode,
    placement.national_grid_points,
    placement.readings_in_squares,
    placement.postcode_shape_to_wgs84,
    places.district_signal_percentiles,
    places.nearest_postcode_signal,
    places.postcode_signal_and_gigabit,
    places.survey_blind_spots,
    samples.sample_one_percent,
    samples.sample_per_square,
    trends.monthly_operator_trend,
    trends.square_yearly_change,
    trends.approx_area_surveyed,
    fixed_coverage.coverage_union_by_name,
    fixed_coverage.fixed_coverage_export,
    fixed_coverage.coverage_source_comparison,
    gigabit.postcode_gigabit_2024,
    gigabit.postcode_gigabit_2025,
    gigabit.status_pivot_dynamic,
    gigabit.postcode_join_audit,
    gigabit.postcode_gigabit_repaired,
    lookups.postcode_point_lookup,
    lookups.authority_postcode_lookup,
    lookups.authority_postcode_areas,
    lookups.lookup_disagreements,
    releases.release_csv_load,
    releases.premises_release_upsert,
    releases.release_changes,
    releases.status_transitions,
    rollout.district_gigabit_rollup,
    rollout.supplier_programme_footprint,
    rollout.rollout_schedule,
    rollout.white_postcode_clusters,
    subsidy.subsidy_postcode_export,
    subsidy.top_white_postcodes,
    inventory.catalog_inventory,
    refresh.refresh_all_exports,
    timing.timed_job_plan,
    live_gigabit.stream_postcode_gigabit,
    ingest.stream_region_ingest,
    ingest.stream_dedup_readings,
    monitors.stream_delivery_windows,
    monitors.stream_square_signal,
    masts.mast_location_estimate,
    rsrp.impute_missing_rsrp,
    segments.square_signal_segments,
    upgrades.gigabit_upgrade_model,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
