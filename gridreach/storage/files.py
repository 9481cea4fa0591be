"""Directory operations on the cluster's Hadoop file system.

Output is written to a hidden staging directory and renamed into place, so readers never see a partial write. This
requires atomic directory renames. Only the staging and scratch directories created by this module are ever deleted.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridreach.session import new_checkpoint_path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader, overriding Spark's default of skipping files over a week old."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return one metadata row per non-hidden, non-empty file at or under ``path``, without reading file contents."""
    return spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    ).drop("content")


def file_version() -> Column:
    """Hash the source file's path, size and modification time. Filtering on the hash prunes files from the scan."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def relative_file_path(
    spark: SparkSession, path: str, uri: str = "_metadata.file_path"
) -> Column:
    """Return a file's path relative to ``path``, or its base name if ``path`` is a file or a glob pattern.

    Spark reports source files as URIs, so a plus sign must not be decoded as a space.
    """
    prefix = qualify_path(spark, path).partition(":")[2] + "/"
    encoded = F.col(uri)
    decoded = F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
    start = F.instr(decoded, prefix)
    return F.when(start > 0, F.substr(decoded, start + len(prefix))).otherwise(
        F.substring_index(decoded, "/", -1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def _remove_on_exit(spark: SparkSession, own_folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(own_folder)
    try:
        yield own_folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path on shared storage for intermediate tables, and delete it on exit."""
    with _remove_on_exit(spark, new_checkpoint_path(spark)) as scratch_dir:
        yield scratch_dir


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, replace: bool = True
) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``path`` once the block has succeeded.

    Existing output is backed up to a sibling ``_superseded`` directory to allow rollback, and is restored if the move
    fails. If ``replace`` is false, an existing ``path`` raises ``FileExistsError``.
    """
    parent, name = posixpath.split(qualify_path(spark, path))
    attempt_id = uuid.uuid4().hex
    with _remove_on_exit(spark, f"{parent}/_staging/{attempt_id}") as staging_path:
        yield staging_path
        backup_path = f"{parent}/_superseded/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{attempt_id}"
        if replace and exists(spark, path):
            move(spark, path, backup_path)
        try:
            move(spark, staging_path, path)
        finally:
            if not exists(spark, path) and exists(spark, backup_path):
                move(spark, backup_path, path)
