"""Readers for zip archives of CSV files.

Python handles only what Spark cannot: it decompresses each member as a stream, in bounded memory, and filters records
as it reads, so the decompressed file is never stored. Spark then parses and casts the remaining records.

An archives DataFrame has an ``archive_id`` and either the file's bytes in ``content`` or a shared storage ``path``.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridreach.regions import Box
from gridreach.sources.csv_streams import BLOCK_BYTES, CsvStream
from gridreach.storage import files, task_files

_SMALL_FILE_BYTES = 1024**2
_RECORDS_PER_BATCH = 10_000

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)

_UNPACKED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "numbers": pa.list_(pa.int64()),
        "texts": pa.list_(pa.string()),
        "size_bytes": pa.int64(),
        "header": pa.list_(pa.string()),
        "types": pa.list_(pa.string()),
        "records": pa.int64(),
        "skipped": pa.int64(),
        "error": pa.string(),
    }
)

Row = dict[str, Any]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the zip files under ``folder``. ``archive_id`` is a hash of the name, so it is stable as files are added."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The archive folder {folder} does not exist.")
    scan_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    paths = sorted(
        re.sub(r"\A(\w+):///", r"\1:/", unquote(uri)) for uri in scan_df.inputFiles()
    )
    if not paths:
        raise FileNotFoundError(f"There are no zip files in {folder}.")
    prefix = files.qualify_path(spark, folder) + "/"
    listing = pa.table(
        {"archive_name": [path.removeprefix(prefix) for path in paths], "path": paths}
    )
    # Use a left join because the binaryFile scan omits zero-byte files.
    archives_df = spark.createDataFrame(listing).join(
        scan_df.select("path", "length", "modificationTime"), "path", "left"
    )
    return archives_df.select(F.xxhash64("archive_name").alias("archive_id"), "*")


def archive_versions(archives_df: DataFrame) -> DataFrame:
    """Return each archive's size in ``bytes`` and a ``version`` hash that changes when the archive is replaced."""
    if "content" in archives_df.columns:
        return archives_df.selectExpr(
            "archive_id", "xxhash64(content) AS version", "length(content) AS bytes"
        )
    return archives_df.selectExpr(
        "archive_id", "xxhash64(length, modificationTime) AS version", "length AS bytes"
    )


def unpack(archives_df: DataFrame, bbox: Box | None = None) -> DataFrame:
    """Unpack archives in one pass into record rows and metadata rows, both with ``archive_id`` and ``member``.

    Record rows hold the ``record_no`` and ``text`` of each record inside ``bbox``. Metadata rows describe a failure
    (``error``), an empty archive, or a member: its ``size_bytes`` and, for CSV, its ``header`` and ``records`` count.
    With ``bbox``, they also hold the inferred column ``types`` and the ``skipped`` count of malformed records, inside
    the bounding box or not. Checksums are verified only at the end of a member, so records may be emitted before the
    error that invalidates them.
    """

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, record_count = [], 0
        for archive in _rows(batches):
            for row in _unpack_archive(archive, bbox):
                buffered_rows.append({"archive_id": archive["archive_id"], **row})
                record_count += 1 + len(row.get("texts", ()))
                if record_count >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _UNPACKED_SCHEMA)
                    buffered_rows, record_count = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _UNPACKED_SCHEMA)

    return (
        _build_work_items(archives_df)
        .mapInArrow(unpack_batches, from_arrow_schema(_UNPACKED_SCHEMA))
        .selectExpr(
            "* EXCEPT (numbers, texts)",
            "inline_outer(arrays_zip(numbers, texts)) AS (record_no, text)",
        )
    )


def _build_work_items(archives_df: DataFrame) -> DataFrame:
    """Partition the work by archive for inline ``content``, or by member for archives on storage."""
    parallelism = archives_df.sparkSession.sparkContext.defaultParallelism
    if "content" in archives_df.columns:
        return archives_df.select("archive_id", "content").repartition(
            parallelism, "archive_id"
        )
    members_df = archives_df.select(
        "archive_id", "path", _list_member_names("path").alias("members")
    )
    return members_df.select(
        "archive_id", "path", F.explode_outer("members").alias("only")
    ).repartition(4 * parallelism)


@F.arrow_udf(from_arrow_schema(_UNPACKED_SCHEMA)["texts"].dataType)
def _list_member_names(paths: pa.Array) -> pa.Array:
    """List the files in each archive, or null if it cannot be opened. The error is reported later, when unpacking."""

    def read_member_names(path: str) -> list[str] | None:
        try:
            with _open_archive({"path": path}) as archive:
                return list(_group_entries_by_path(archive))
        except _CORRUPT_ARCHIVE_ERRORS:
            return None

    return pa.array(map(read_member_names, paths.to_pylist()), pa.list_(pa.string()))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


@contextmanager
def _open_archive(archive: Row) -> Iterator[zipfile.ZipFile]:
    stream = (
        io.BytesIO(archive["content"])
        if "content" in archive
        else _open_stored_file(archive["path"])
    )
    try:
        with stream, zipfile.ZipFile(stream) as zip_file:
            yield zip_file
    except OSError as error:
        # The bzip2 codec raises OSError for corrupt data. Storage failures raise it too and must still propagate.
        if error.args == ("Invalid data stream",):
            raise zipfile.BadZipFile(error) from error
        raise


def _open_stored_file(path: str) -> io.BytesIO | pa.NativeFile:
    """Open a file on storage, buffering it in memory if it is small.

    In very small files zipfile seeks to before the start, which Python streams allow but Arrow streams do not.
    """
    stream = task_files.open_file(path)
    if stream.size() > _SMALL_FILE_BYTES:
        return stream
    with stream:
        return io.BytesIO(stream.read())


def _group_entries_by_path(
    archive: zipfile.ZipFile,
) -> dict[str, list[zipfile.ZipInfo]]:
    """Group file entries by path, preserving archive order."""
    entries_by_path = {}
    for entry in archive.infolist():
        if not entry.is_dir():
            entries_by_path.setdefault(entry.filename, []).append(entry)
    return entries_by_path


def _unpack_archive(work_item: Row, bbox: Box | None) -> Iterator[Row]:
    """Yield rows for an archive, or for the member named in ``only``. Storage errors propagate so Spark can retry."""
    try:
        with _open_archive(work_item) as archive:
            entries_by_path = _group_entries_by_path(archive)
            if not entries_by_path:
                yield {}
            for name in (
                entries_by_path
                if work_item.get("only") is None
                else [work_item["only"]]
            ):
                *superseded_entries, entry = entries_by_path[name]
                for superseded_entry in superseded_entries:
                    _verify_entry(archive, superseded_entry)
                metadata = {"member": name, "size_bytes": entry.file_size}
                if name.lower().endswith(".csv"):
                    yield from _unpack_csv(archive, entry, metadata, bbox)
                else:
                    _verify_entry(archive, entry)
                    yield metadata
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _verify_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with archive.open(entry) as stream:
        while stream.read(BLOCK_BYTES):
            pass


def _unpack_csv(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, metadata: Row, bbox: Box | None
) -> Iterator[Row]:
    csv_stream = CsvStream(partial(archive.open, entry))
    for record_numbers, records in csv_stream.inside(bbox):
        if len(records):
            yield {
                "member": entry.filename,
                "numbers": record_numbers,
                "texts": records.to_numpy(zero_copy_only=False),
            }
    counts = {"records": csv_stream.records, "skipped": csv_stream.sifter.skipped}
    yield {
        **metadata,
        "header": csv_stream.sifter.header,
        "types": csv_stream.sifter.types,
        **counts,
    }
