"""Reproducible random samples of the readings."""

from pyspark.sql import DataFrame, SparkSession

from gridreach.operators.readings import deduplicate_readings
from gridreach.operators.sampling import sample_fraction, sample_per_group
from gridreach.plans.signal.placement import load_squares
from gridreach.regions import REGION_BOX, Box
from gridreach.schemas import COORDINATES, READING_KEY
from gridreach.sources.datasets import load
from gridreach.spatial.national_grid import to_national_grid
from gridreach.spatial.squares import join_points_to_squares

SEED = 42


def sample_one_percent(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = REGION_BOX,
    fraction: float = 0.01,
    seed: int = SEED
) -> DataFrame:
    """Sample a fraction of the readings in a bounding box for inspection. Deterministic for the same seed and files."""
    readings = load(spark, data_dir, "signal_readings")
    return sample_fraction(readings.filter(box.contains()), fraction, seed).drop(
        "delivered_at"
    )


def sample_per_square(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int = SEED
) -> DataFrame:
    """Take a stratified sample of up to ``size`` readings per square, to keep point maps small enough to render.

    Readings are deduplicated first. ``weight`` is the number of readings in the square that a sampled row represents.
    """
    readings = load(spark, data_dir, "signal_readings").select(
        *READING_KEY, *COORDINATES
    )
    gridded_readings = join_points_to_squares(
        to_national_grid(readings), load_squares(spark, data_dir)
    )
    deduplicated = deduplicate_readings(
        gridded_readings.select("plan_no", *readings.columns)
    )
    sampled = sample_per_group(deduplicated, ["plan_no"], READING_KEY, size, seed)
    return sampled.selectExpr(
        "plan_no",
        "pick_no",
        "group_rows AS square_readings",
        "weight",
        *readings.columns
    )
