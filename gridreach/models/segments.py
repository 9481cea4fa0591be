"""K-means segmentation of grid squares by each operator's signal strength."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.plans.signal.placement import (
    RSRP_COLUMNS,
    load_squares,
    project_readings,
    square_medians,
)
from gridreach.session import checkpoint
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace

# K-means has converged once centroids move less than this many decibels per iteration.
_TOLERANCE = 0.05


def square_signal_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster the squares with measurements for all operators by median rsrp, and write each cluster's profile.

    K-means segment ids are arbitrary: see the ``segments`` output to interpret them.
    """
    points = project_readings(load(spark, data_dir, "signal_readings"), RSRP_COLUMNS)
    profiles = (
        square_medians(points, load_squares(spark, data_dir), RSRP_COLUMNS)
        .select("plan_no", *RSRP_COLUMNS)
        .dropna()
    )
    segmented_df = with_segments(profiles, RSRP_COLUMNS, segments, seed)
    means = (F.avg(name).alias(name) for name in RSRP_COLUMNS)
    Workspace(spark, out_dir).write(
        "segments",
        segmented_df.groupBy("segment").agg(F.count("*").alias("squares"), *means),
    )
    return segmented_df


def with_segments(
    df: DataFrame, columns: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a k-means ``segment`` column. No segment is empty, provided there are enough distinct profiles."""
    profiles = checkpoint(df)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.select(array_to_vector(F.array(*columns)).alias("features"))
    model = KMeans(k=segments, seed=seed, tol=_TOLERANCE).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # K-means may produce an empty cluster. Reseed it with the profile furthest from its assigned centroid.
    while True:
        assigned_df = _assign_nearest_centre(profiles, columns, centroids)
        furthest_by_segment = dict(
            assigned_df.groupBy("segment")
            .agg(F.max(F.array("distance", *columns)))
            .collect()
        )
        distance, *furthest_profile = max(furthest_by_segment.values())
        if len(furthest_by_segment) == segments or distance == 0:
            return assigned_df.drop("distance")
        centroids = [
            *(centroids[segment] for segment in sorted(furthest_by_segment)),
            furthest_profile,
        ]


def _assign_nearest_centre(
    profiles: DataFrame, columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's index as ``segment`` and the squared ``distance`` to it."""

    def build_candidate_expr(segment: int) -> str:
        squared_diffs = (
            f"power({name} - {value!r}D, 2)"
            for name, value in zip(columns, centroids[segment], strict=True)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"

    nearest = f"array_min(array({', '.join(map(build_candidate_expr, range(len(centroids))))}))"
    return profiles.selectExpr("*", f"inline(array({nearest}))")
