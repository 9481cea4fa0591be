"""Tests that output writes are atomic and batch writes are idempotent."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridreach.session import (
    TUNING_CONFIG,
    checkpoint,
    overridden,
    get_checkpoint_dir,
    apply_tuning_defaults,
)
from gridreach.storage import files
from gridreach.storage.batches import KeyedTable
from gridreach.storage.catalog import TableExistsError
from gridreach.storage.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    get_query_plan,
)


@pytest.fixture
def failing_rows(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 99, id, raise_error('made-up failure')) AS id"
    )


def test_failed_write_leaves_existing_output_unchanged(
    spark, workspace, tmp_path, failing_rows
):
    workspace.write("numbers", spark.range(2))
    mtimes_before = get_file_mtimes(tmp_path / "out" / "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        workspace.write("numbers", failing_rows)
    assert get_file_mtimes(tmp_path / "out" / "numbers") == mtimes_before


def test_overwrite_archives_previous_output(spark, workspace, tmp_path):
    workspace.write("numbers", spark.range(2))
    assert workspace.write("numbers", spark.range(5)).count() == 5
    (superseded_path,) = (tmp_path / "out" / "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_path)).count() == 2


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with files.scratch_folder(spark) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert scratch_dir.startswith(get_checkpoint_dir(spark))
    assert not files.exists(spark, scratch_dir)


def test_save_honours_if_exists_mode(spark, workspace):
    database = workspace.database
    database.save("numbers", spark.range(1))
    assert database.save("numbers", spark.range(2)).count() == 2
    assert database.save("numbers", spark.range(3), if_exists="keep").count() == 2
    with pytest.raises(TableExistsError):
        database.save("numbers", spark.range(4), if_exists="fail")
    assert spark.sql(f"SELECT count(*) FROM {database.name}.numbers").first()[0] == 2


def test_failed_save_leaves_existing_table_readable(spark, workspace, failing_rows):
    workspace.database.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        workspace.database.save("numbers", failing_rows)
    assert workspace.database.table("numbers").count() == 2


def test_add_columns_adds_new_column_and_rejects_duplicate(spark, workspace):
    workspace.database.save("numbers", spark.range(2))
    assert_same_rows(
        workspace.database.add_columns("numbers", {"next": F.col("id") + 1}),
        [(0, 1), (1, 2)],
    )
    with pytest.raises(ValueError, match="next"):
        workspace.database.add_columns("numbers", {"NEXT": F.lit(0)})


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, workspace):
    workspace.database.save("numbers", spark.range(2))
    spark.sql(f"DROP TABLE {workspace.database.name}.numbers")
    assert Workspace(spark, workspace.root).database.table("numbers").count() == 2


def test_database_lists_only_its_own_tables(spark, workspace):
    spark.range(1).createOrReplaceTempView("postcode_view")
    workspace.child("other").database.save("postcode_elsewhere", spark.range(1))
    for name in ("postcodes", "squares"):
        workspace.database.save(name, spark.range(3))
    assert workspace.database.table_names() == ["postcodes", "squares"]
    assert_same_rows(
        workspace.database.describe("*code*"), [("postcodes", "id", 1, "bigint", 3)]
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, workspace):
    schema = "key string, value int"
    table = KeyedTable(
        spark, workspace.path("keyed"), schema, ["key"], snapshot_every=2
    )
    batches = {
        0: {"a": 1, "b": 2},
        1: {"b": None, "c": 3},
        5: {"a": 4, "b": 5},
        6: {},
        7: {"c": None},
    }
    expected_state = {}
    for batch_id, changes in batches.items():
        table.upsert(
            batch_id,
            create_dataframe(spark, schema, changes.items()),
            delete_where=F.col("value").isNull(),
        )
        table.upsert(batch_id, create_dataframe(spark, schema, [("repeated", 0)]))
        assert_same_rows(table.read(before=batch_id), expected_state.items())
        expected_state = {
            key: value
            for key, value in (expected_state | changes).items()
            if value is not None
        }
    assert_same_rows(table.read(), expected_state.items())
    assert_same_rows(
        table.read(keys_in=create_dataframe(spark, "key string", ["b", "c"])),
        [("b", 5)],
    )
    with pytest.raises(ValueError, match="after batch 7"):
        table.upsert(3, create_dataframe(spark, schema, []))


def test_checkpoints_are_written_to_shared_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_tuning_defaults_do_not_override_user_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with overridden(spark, conf_key, 100):
        assert apply_tuning_defaults(spark).conf.get(conf_key) == "100"
        spark.conf.unset(conf_key)
        assert (
            apply_tuning_defaults(spark).conf.get(conf_key) == TUNING_CONFIG[conf_key]
        )


def test_overwrite_rolls_back_if_staged_output_cannot_be_moved(
    spark, workspace, monkeypatch
):
    def move_unless_staged(session, source, target):
        if "_staging" in source:
            raise OSError("made-up failure")
        original_move(session, source, target)

    workspace.write("numbers", spark.range(2))
    original_move = files.move
    monkeypatch.setattr(files, "move", move_unless_staged)
    with pytest.raises(OSError, match="made-up failure"):
        workspace.write("numbers", spark.range(5))
    assert spark.read.parquet(workspace.path("numbers")).count() == 2


def test_keyed_table_single_key_lookup_prunes_to_one_bucket(spark, workspace):
    table = KeyedTable(
        spark, workspace.path("keyed"), "id bigint, value int", ["id"], buckets=4
    )
    table.upsert(0, spark.range(100).withColumn("value", F.lit(1)))
    result_df = table.read(keys_in=spark.range(7, 8))
    assert re.search(
        r"PartitionFilters: .*key_bucket#\d+ = \d",
        get_query_plan(result_df, "formatted"),
    )
    assert_same_rows(result_df, [(7, 1)])
