"""Clean, validate and reshape the combined raw readings."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridreach.functions.text import names_where
from gridreach.operators.cleaning import (
    clean_keeping_negatives,
    clean_standard,
    count_cleaning_losses,
    is_unparseable,
    text_measure_columns,
)
from gridreach.operators.columns import quoted
from gridreach.operators.readings import (
    deduplicate_readings,
    operator_columns,
    unpivot_by_operator,
    reading_month,
    valid_measures,
)
from gridreach.regions import VALID_LOCATION_BOX
from gridreach.schemas import COORDINATES, READING_KEY, RSSI_RANGE, measure_columns
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

_CELL_IDS = ("pci", "arfcn")
_LEVELS = ("rssi", "sinr", "rsrp", "rsrq")


def clean_signal_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings after standard cleaning, which casts the month to a date and string measures to numbers.

    Standard cleaning also discards negative numbers stored as strings. Unparseable values are counted in a report.
    """
    workspace = Workspace(spark, out_dir)
    observation = Observation()
    readings = load(spark, data_dir, "signal_readings").drop("delivered_at")
    counts = [
        F.count_if(is_unparseable(F.col(quoted(name)))).alias(name)
        for name in text_measure_columns(readings)
    ]
    cleaned = workspace.write(
        "clean",
        clean_standard(readings.observe(observation, *counts) if counts else readings),
    )
    workspace.report("unreadable_values", observation.get if counts else {})
    return cleaned


def clean_keep_negatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and write the readings, preserving negative signal levels and non-numeric string columns.

    Prefer this for analysis: rsrp and rsrq are always negative, so standard cleaning sets them to null.
    """
    readings = load(spark, data_dir, "signal_readings").drop("delivered_at")
    return Workspace(spark, out_dir).write(
        "clean_with_negatives", clean_keeping_negatives(readings)
    )


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that standard cleaning keeps and discards in each string measure column.

    Each value falls into exactly one category: null, discarded negative, junk, kept or unparseable.
    """
    return count_cleaning_losses(load(spark, data_dir, "signal_readings"))


def reading_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the raw readings and count the failures of each check per source file.

    Deduplicated readings are written to ``verdict=accepted`` or, with their failed checks, to ``verdict=quarantined``.
    """
    readings = load(spark, data_dir, "signal_readings")
    fault_conditions = _fault_conditions()
    validated = (
        deduplicate_readings(readings, F.count("*").alias("copies"))
        .withColumn("faults", names_where(fault_conditions))
        .withColumn(
            "verdict", F.expr("IF(array_size(faults) = 0, 'accepted', 'quarantined')")
        )
    )
    stored = Workspace(spark, out_dir).write(
        "validated", validated, partition_by=["verdict"]
    )
    return stored.groupBy("source_file").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        *(
            F.count_if(F.array_contains("faults", fault)).alias(fault)
            for fault in fault_conditions
        ),
        F.count_if(F.col("verdict") == "quarantined").alias("rejected"),
        F.count_if(F.col("verdict") == "accepted").alias("accepted"),
    )


def operator_readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the wide readings and unpivot them into one typed row per reading and detected operator.

    Invalid signal levels and months become null. Rows with no valid signal level are dropped.
    """
    readings = load(spark, data_dir, "signal_readings")
    typed = readings.select(
        *READING_KEY,
        reading_month().alias("month"),
        *COORDINATES,
        *measure_columns(*_CELL_IDS),
        *valid_measures(readings, measure_columns(*_LEVELS)),
    )
    get_measures = partial(operator_columns, measures=[*_CELL_IDS, *_LEVELS])
    unpivoted = unpivot_by_operator(
        deduplicate_readings(typed), [*READING_KEY, "month", *COORDINATES], get_measures
    )
    with_signal = unpivoted.filter(F.coalesce(*_LEVELS).isNotNull())
    return with_signal.select(
        *READING_KEY, "operator", "month", *COORDINATES, *_CELL_IDS, *_LEVELS
    )


def _fault_conditions() -> dict[str, Column]:
    """Return the failure condition for each check. A null rssi is valid: it means the operator was not detected."""
    return {
        "bad_position": ~VALID_LOCATION_BOX.contains().eqNullSafe(True),
        "bad_month": reading_month().isNull(),
        "bad_hour": ~F.col("hour_ref").between(0, 23).eqNullSafe(True),
        "bad_rssi": F.greatest(
            *(~F.col(name).between(*RSSI_RANGE) for name in measure_columns("rssi"))
        ),
    }
