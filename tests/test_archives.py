"""Test the archive jobs against the standard library's zip and CSV readers. The corrupt archives are synthetic."""

import csv
import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow.parquet as pq
import pytest

from gridreach.plans.ingest import archives as jobs
from gridreach.plans.ingest.drift import combine_drifting_members, schema_drift_report
from gridreach.plans.ingest.members import ArchiveMembers
from gridreach.plans.ingest.point_tables import archives_to_point_table
from gridreach.plans.ingest.scanner_files import csv_region_extract
from gridreach.regions import REGION_BOX
from gridreach.schemas import SCANNER_FILE_SCHEMA
from gridreach.sources import archives as source
from gridreach.sources.datasets import load
from tests import made_up
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    collect_sorted_rows,
)

DECIMAL_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TYPES = ["empty", "bigint", "double", "string"]


@dataclass
class ArchiveMember:
    archive_id: int
    name: str
    data: bytes

    @cached_property
    def lines(self) -> list[list[str]]:
        lines = []
        try:
            lines.extend(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(self.data.decode("utf-8-sig"), newline=""),
                        strict=True,
                    ),
                )
            )
        except csv.Error:
            lines.append(["a record whose quote never closes"])
        return lines or [[]]

    @cached_property
    def records(self) -> dict[int, dict[str, str]]:
        header, *lines = self.lines
        return {
            record_no: dict(zip(header, line))
            for record_no, line in enumerate(lines, 1)
            if len(line) == len(header)
        }

    @property
    def status(self) -> str:
        if not self.name.lower().endswith(".csv"):
            return "not_csv"
        return (
            "ok"
            if {"latitude", "longitude"} <= set(self.lines[0])
            else "no_coordinates"
        )

    def type_of(self, column: str) -> str:
        if column not in self.lines[0]:
            return "absent"
        return max(
            (type_of(record[column]) for record in self.records.values()),
            key=TYPES.index,
            default="empty",
        )


class ExtractedArchives:
    """Plain Python reference implementation that extracts every archive in a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        rows = pq.read_table(f"{data_dir}/signal_archives.parquet").to_pylist()
        self.archives = {
            row["archive_id"]: extract_members(row["archive_id"], row["content"])
            for row in rows
        }
        self.ingested = [
            member
            for members in self.archives.values()
            for member in members or []
            if member.status == "ok"
        ]
        self.columns = {name for member in self.ingested for name in member.lines[0]}
        self.kept = {
            (member.archive_id, member.name, record_no): record
            for member in self.ingested
            for record_no, record in member.records.items()
            if is_decimal_in_range(record["latitude"], 51.27, 51.9)
            and is_decimal_in_range(record["longitude"], -3.021, -2.252)
        }

    def combined_type(self, column: str) -> str:
        inferred_types = {member.type_of(column) for member in self.ingested} - {
            "absent",
            "empty",
        }
        return max(inferred_types, key=TYPES.index, default="string")

    def outcomes(self) -> list[tuple]:
        def get_outcome(archive_id, members):
            member_names = [
                member
                for record_archive_id, member, _ in self.kept
                if record_archive_id == archive_id
            ]
            has_csv = any(member.status != "not_csv" for member in members or [])
            status = (
                "unreadable" if members is None else "done" if has_csv else "no_csv"
            )
            return archive_id, status, len(set(member_names)), len(member_names)

        return [get_outcome(*archive) for archive in self.archives.items()]


def extract_members(archive_id: int, content: bytes) -> list[ArchiveMember] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            data_by_name = {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except (zipfile.BadZipFile, zlib.error, OSError):
        return None
    return [ArchiveMember(archive_id, *member) for member in data_by_name.items()]


def is_decimal_in_range(text: str, low: float, high: float) -> bool:
    return bool(DECIMAL_PATTERN.fullmatch(text)) and low <= float(text) <= high


def position(record: dict[str, str]) -> tuple[float, float]:
    return float(record["latitude"]), float(record["longitude"])


def type_of(text: str) -> str:
    if not DECIMAL_PATTERN.fullmatch(text):
        return "string" if text else "empty"
    return "bigint" if "." not in text and -(2**63) <= int(text) < 2**63 else "double"


def clean_value(column: str, dtype: str, text: str) -> object:
    if column == "month_year":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    if dtype == "string" and column not in ("latitude", "longitude"):
        return (
            float(text)
            if re.fullmatch(r"nan|\+?[0-9]+(\.[0-9]+)?(e\+?[0-9]+)?", text)
            else None
        )
    return float(text) if text else None


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def unzipped(request) -> ExtractedArchives:
    return ExtractedArchives(request.getfixturevalue(request.param))


def test_manifest(spark, unzipped):
    expected = [
        (archive_id, None, "empty", None, None)
        for archive_id, members in unzipped.archives.items()
        if members == []
    ]
    expected += [
        (archive_id, None, "unreadable", None, None)
        for archive_id, members in unzipped.archives.items()
        if members is None
    ]
    expected += [
        (
            archive_id,
            member.name,
            member.status,
            len(member.data),
            None if member.status == "not_csv" else len(member.lines) - 1,
        )
        for archive_id, members in unzipped.archives.items()
        for member in members or []
    ]
    assert_same_rows(jobs.archive_manifest(spark, unzipped.data_dir), expected)


def test_region_ingest_writes_all_columns_and_reports_skipped_archives(
    spark, unzipped, tmp_path
):
    expected = [
        (
            *key,
            *position(row),
            row.get("month_year") or None,
            sum(map(bool, row.values())),
        )
        for key, row in unzipped.kept.items()
    ]
    assert_same_rows(
        jobs.archive_region_ingest(spark, unzipped.data_dir, str(tmp_path)), expected
    )
    assert pq.read_table(tmp_path / "extracts").num_columns == len(unzipped.columns) + 4
    reported = collect_sorted_rows(
        pq.read_table(
            tmp_path / "reports/passed_over", columns=["archive_id", "status"]
        )
    )
    assert {
        outcome[:2] for outcome in unzipped.outcomes() if outcome[1] != "done"
    } <= set(reported)


def test_schema_drift(spark, unzipped):
    expected = []
    for column in unzipped.columns:
        dtypes = [member.type_of(column) for member in unzipped.ingested]
        for member, dtype in zip(unzipped.ingested, dtypes):
            ordinal = None if dtype == "absent" else member.lines[0].index(column) + 1
            expected.append(
                (
                    member.archive_id,
                    member.name,
                    column,
                    ordinal,
                    dtype,
                    len(set(dtypes) - {"empty"}) > 1,
                )
            )
    assert_same_rows(schema_drift_report(spark, unzipped.data_dir), expected)


def test_combines_members_from_archives_and_from_resumable_ingest(
    spark, unzipped, tmp_path
):
    expected = []
    for column in unzipped.columns:
        dtype = unzipped.combined_type(column)
        parse = {"bigint": int, "double": float, "string": str}[dtype]
        values = [
            parse(record[column])
            for record in unzipped.kept.values()
            if record.get(column)
        ]
        total = math.fsum(values) if values and dtype != "string" else None
        expected.append(
            (column, dtype, len(unzipped.kept), len(values), len(set(values)), total)
        )
    assert_same_rows(combine_drifting_members(spark, unzipped.data_dir), expected)
    jobs.archive_ingest_resume(spark, unzipped.data_dir, str(tmp_path))
    assert_same_rows(
        combine_drifting_members(spark, "unused", extracts_dir=str(tmp_path)), expected
    )


def test_ingest_end_to_end(spark, unzipped, tmp_path):
    dtypes = {column: unzipped.combined_type(column) for column in SCANNER_FILE_SCHEMA}
    expected = [
        (
            *key,
            *(
                clean_value(column, dtype, record.get(column, ""))
                for column, dtype in dtypes.items()
            ),
            made_up.point_wkb(*reversed(position(record))).hex().upper(),
        )
        for key, record in unzipped.kept.items()
    ]
    assert_same_rows(
        archives_to_point_table(spark, unzipped.data_dir, str(tmp_path)), expected
    )
    assert {
        pq.read_table(tmp_path / stage).num_rows
        for stage in ("extracts", "combined", "clean")
    } == {len(expected)}


def test_ingest_resumes_idempotently_after_mid_batch_failure(
    spark, unzipped, tmp_path, monkeypatch
):
    archives_df = load(spark, unzipped.data_dir, "signal_archives")
    versions_df = source.archive_versions(archives_df)
    commit_log = jobs.get_wave_commit_log(spark, str(tmp_path / "waves"))
    jobs.ingest_wave(
        archives_df, versions_df.filter("archive_id < 2"), commit_log, REGION_BOX
    )
    first_batch_mtimes = get_file_mtimes(tmp_path)

    # Inject a failure after the second batch writes its records but before it records its progress.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ArchiveMembers, "archive_statuses", lambda members: 1 / 0)
        jobs.ingest_wave(archives_df, versions_df, commit_log, REGION_BOX)
    assert get_file_mtimes(tmp_path) == first_batch_mtimes

    assert_same_rows(
        jobs.archive_ingest_resume(spark, unzipped.data_dir, str(tmp_path)),
        unzipped.outcomes(),
    )
    final_mtimes = get_file_mtimes(tmp_path)
    assert first_batch_mtimes.items() < final_mtimes.items()
    stored_df = spark.read.parquet(f"{tmp_path}/waves/batch=*/records").select(
        "archive_id", "member", "record_no"
    )
    assert_same_rows(stored_df, unzipped.kept)

    jobs.archive_ingest_resume(spark, unzipped.data_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_zip_directory_input_matches_table_input(spark, awkward_dir, tmp_path):
    archive_dir = tmp_path / "signal_archives" / "2022 + 100%"
    archive_dir.mkdir(parents=True)
    for index, content in enumerate(made_up.build_edge_case_archives()):
        (archive_dir / f"scan [{index}].{'ZIP' if index % 2 else 'zip'}").write_bytes(
            content
        )
    for job in (jobs.archive_manifest, jobs.archive_region_ingest):
        assert_same_rows(
            job(spark, str(tmp_path)).drop("archive_id"),
            job(spark, awkward_dir).drop("archive_id"),
        )


@pytest.mark.parametrize("made", ["elsewhere", "signal_archives"])
def test_missing_or_empty_directory_raises_without_writing_output(
    spark, tmp_path, made
):
    (tmp_path / made).mkdir()
    with pytest.raises(FileNotFoundError, match="signal_archives"):
        jobs.archive_region_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_record_numbers_are_sequential_across_blocks(spark):
    records = [
        f'51.5,-2.5,{record_no},"two\nlines {"x" * 200}"'
        for record_no in range(1, 50_001)
    ]
    content = made_up.make_zip(
        ("large.csv", "\r\n".join(["latitude,longitude,number,text", *records]))
    )
    unpacked_df = source.unpack(
        create_dataframe(spark, made_up.ARCHIVES_SCHEMA, [(1, "large.zip", content)]),
        REGION_BOX,
    )
    assert_same_rows(
        unpacked_df.filter("text IS NOT NULL").select("record_no", "text"),
        enumerate(records, 1),
    )


@pytest.mark.parametrize("following", [1000, 90_000])
def test_skips_and_reports_one_record_per_unclosed_quote(spark, tmp_path, following):
    def make_valid_lines(count):
        return [
            made_up.make_scanner_line(latitude=51.5 + n % 2, add_plmn_top1_ee="x" * 150)
            for n in range(count)
        ]

    malformed = made_up.make_scanner_line() + '"oops'
    text = "\n".join(
        [
            made_up.make_csv_line(SCANNER_FILE_SCHEMA),
            *make_valid_lines(10),
            malformed,
            *make_valid_lines(following),
            malformed,
            *make_valid_lines(10),
        ]
    )
    (tmp_path / "signal_lines.csv").write_text(text)
    (tmp_path / "signal_archives").mkdir()
    (tmp_path / "signal_archives" / "a.zip").write_bytes(
        made_up.make_zip(("a.csv", text))
    )

    stored_df = jobs.archive_region_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        stored_df.count()
        == csv_region_extract(spark, str(tmp_path)).count()
        == following // 2 + 10
    )
    assert collect_sorted_rows(
        pq.read_table(
            tmp_path / "out/reports/passed_over", columns=["member", "skipped"]
        )
    ) == [("a.csv", 2)]
    assert jobs.archive_manifest(spark, str(tmp_path)).first().records == following + 22
    assert (
        source.unpack(load(spark, str(tmp_path), "signal_archives"), REGION_BOX).count()
        == stored_df.count() + 1
    )


def test_replaced_archive_is_reingested_and_supersedes_old_rows(spark, tmp_path):
    def make_archive(record_count):
        return made_up.make_zip(
            ("a.csv", "latitude,longitude\n" + "51.5,-2.5\n" * record_count)
        )

    archive_dir = tmp_path / "signal_archives" / "2022 + 100%"
    out_dir = str(tmp_path / "out")
    archive_dir.mkdir(parents=True)
    deliveries = [
        (make_archive(500)[:-30], "unreadable", 0),
        (make_archive(500), "done", 500),
        (make_archive(7), "done", 7),
    ]
    for content, *expected in deliveries:
        (archive_dir / "a.zip").write_bytes(content)
        outcomes_df = jobs.archive_ingest_resume(spark, str(tmp_path), out_dir)
        assert_same_rows(outcomes_df.select("status", "rows_stored"), [expected])
    assert (
        combine_drifting_members(spark, "unused", extracts_dir=out_dir)
        .first()
        .row_count
        == 7
    )
