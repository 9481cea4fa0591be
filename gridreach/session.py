"""Spark session defaults and the shared directory for checkpoints and intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that process data in batches reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Whole-stage codegen over all fifty reading columns produces a method that takes tens of seconds to JIT-compile.
    "spark.sql.codegen.maxFields": "24",
}

# Performance settings that never affect job results.
TUNING_CONFIG = {
    # Optimise skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a few output partitions concurrently instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Python workers hold several copies of each batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("gridreach").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default tuning settings without overriding values already set on the session."""
    for setting, value in TUNING_CONFIG.items():
        set_default(spark, setting, value)
    return spark


def set_default(spark: SparkSession, setting: str, value: object) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(value))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution coalesces small partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridreach-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gridreach-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
