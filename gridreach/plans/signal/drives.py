"""Analysis of consecutive readings within each drive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.sphere import great_circle_metres
from gridreach.operators.readings import unpivot_by_operator
from gridreach.operators.sequences import summarize_runs, with_previous
from gridreach.regions import VALID_LOCATION_BOX
from gridreach.schemas import (
    COORDINATES,
    OPERATORS,
    READING_KEY,
    measure_column,
    measure_columns,
)
from gridreach.sources.datasets import load

# Consecutive readings further apart than this belong to separate drives.
MAX_STEP_METRES = 1000.0

_RUN_COLUMNS = ("first_rnum", "last_rnum", "readings", "length_m")


def cell_handovers(
    spark: SparkSession, data_dir: str, *, max_step_metres: float = MAX_STEP_METRES
) -> DataFrame:
    """Count handovers and distinct source files for each operator and pair of cell IDs.

    A handover is a change of strongest cell between consecutive readings in the same drive. Changes across readings
    with a null cell ID are not counted.
    """
    steps = compute_drive_steps(
        load(spark, data_dir, "signal_readings"), *measure_columns("pci")
    )

    def build_handover_columns(operator: str) -> dict[str, Column]:
        pci = measure_column("pci", operator)
        return {"from_pci": F.col(f"previous.{pci}"), "to_pci": F.col(pci)}

    return (
        unpivot_by_operator(
            steps.filter(F.col("step_m") <= max_step_metres),
            ["source_file"],
            build_handover_columns,
        )
        .filter("from_pci != to_pci")
        .groupBy("operator", "from_pci", "to_pci")
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("source_file").alias("source_files"),
        )
    )


def no_signal_stretches(
    spark: SparkSession, data_dir: str, *, max_step_metres: float = MAX_STEP_METRES
) -> DataFrame:
    """Return each operator's contiguous road segments with no signal, and their lengths.

    A reading has no signal when the operator's cell ID and RSSI are both null. A segment ends when the signal returns
    or the drive ends. A single-reading segment has length 0.
    """
    no_signal_flags = [
        F.expr(
            f"{measure_column('pci', op)} IS NULL AND {measure_column('rssi', op)} IS NULL AS silent_{op}"
        )
        for op in OPERATORS
    ]
    steps = compute_drive_steps(
        load(spark, data_dir, "signal_readings"), *no_signal_flags
    )

    def build_no_signal_columns(operator: str) -> dict[str, Column]:
        continues_run = F.col(f"previous.silent_{operator}") & (
            F.col("step_m") <= max_step_metres
        )
        return {
            "silent": F.col(f"silent_{operator}"),
            "continues": continues_run.eqNullSafe(True),
        }

    no_signal_steps = unpivot_by_operator(
        steps, [*READING_KEY, "block", "step_m"], build_no_signal_columns
    ).filter("silent")
    runs = summarize_runs(
        no_signal_steps, ["source_file", "operator"], "rnum", "continues", "step_m"
    )
    return runs.toDF("source_file", "operator", *_RUN_COLUMNS)


def drive_summaries(
    spark: SparkSession, data_dir: str, *, max_step_metres: float = MAX_STEP_METRES
) -> DataFrame:
    """Split each file into drives at gaps over ``max_step_metres`` and return each drive's reading count and length.

    A high reading count over a short distance indicates a parked vehicle.
    """
    steps = compute_drive_steps(load(spark, data_dir, "signal_readings"))
    flagged_steps = steps.withColumn(
        "continues", (F.col("step_m") <= max_step_metres).eqNullSafe(True)
    )
    return summarize_runs(
        flagged_steps, ["source_file"], "rnum", "continues", "step_m"
    ).toDF("source_file", *_RUN_COLUMNS)


def compute_drive_steps(readings: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return deduplicated, validly located readings with the file's ``previous`` reading and its distance, ``step_m``."""
    valid_readings = readings.filter(VALID_LOCATION_BOX.contains()).select(
        *READING_KEY, *COORDINATES, *extra_columns
    )
    distance = great_circle_metres(
        "previous.latitude", "previous.longitude", *COORDINATES
    )
    return with_previous(valid_readings, ["source_file"], "rnum").withColumn(
        "step_m", distance
    )
