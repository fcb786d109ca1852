"""Tests that runs and keyed tables never expose partial writes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import (
    list_intermediate_tables,
    collect_rows,
    count_scanned_rows,
    watch_writes,
)
from tillroll.operators.rows import key_range_filter
from tillroll.session import (
    checkpoint,
    release,
    scratch_folder,
    scratch_tables,
    get_checkpoint_dir,
)
from tillroll.sinks import keyed
from tillroll.sinks.folders import Folder
from tillroll.sinks.runs import Run, publish
from tillroll.streaming.job import StreamJob


def make_failing_df(spark):
    return spark.range(8).selectExpr("if(id = 5, raise_error('stopped'), id) AS id")


def test_run_becomes_latest_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Run.latest(spark, output_dir)
    publish(spark.range(1), output_dir, "numbers")
    with pytest.raises(Exception, match="stopped"):
        publish(make_failing_df(spark), output_dir, "numbers")
    assert Run.latest(spark, output_dir).read("numbers").count() == 1
    publish(spark.range(3), output_dir, "numbers")
    assert Run.latest(spark, output_dir).read("numbers").count() == 3


def test_files_without_commit_marker_are_not_read_as_table(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "table"))
    spark.range(5).write.parquet(folder.path)
    with pytest.raises(FileNotFoundError):
        folder.read_table()
    folder.write_table(spark.range(2))
    with pytest.raises(FileExistsError):
        folder.write_table(spark.range(9))
    assert folder.read_table().count() == 2
    (uncommitted_dir,) = tmp_path.glob("_unfinished-*")
    assert spark.read.parquet(*map(str, uncommitted_dir.glob("*.parquet"))).count() == 5


def test_scratch_folder_is_deleted_on_exit(spark):
    tables_before = list_intermediate_tables(spark)
    with scratch_folder(spark) as path:
        spark.range(3).write.parquet(path)
        assert len(list_intermediate_tables(spark) - tables_before) == 1
    assert list_intermediate_tables(spark) == tables_before


def test_keyed_table_handles_upserts_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 3)
    batches = [
        {1: "a", None: "b", 2: None},
        {1: "c", 3: "d"},
        {None: None, 1: None},
        {1: "e"},
        {None: "f", 3: None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table = keyed.KeyedTable(Folder(spark, str(tmp_path)), ["id"])
        assert not table.has_batch(batch_id)
        rows = [(key, value, value is None) for key, value in changes.items()]
        schema = f"id int, value string, {keyed.DELETED_COLUMN} boolean"
        table.upsert(spark.createDataFrame(rows, schema), batch_id)

        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert table.has_batch(batch_id)
    assert dict(collect_rows(spark.read.parquet(table.compact()))) == expected


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    def open_table():
        return keyed.KeyedTable(Folder(spark, str(tmp_path)), ["id"])

    open_table().replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        open_table().upsert(make_failing_df(spark))
    open_table().upsert(spark.range(1, 3))
    assert sorted(collect_rows(open_table().read())) == [(0,), (1,), (2,)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 2)
    table = keyed.KeyedTable(Folder(spark, str(tmp_path)), ["id"])
    table.replace(spark.range(1_000))
    with watch_writes() as written_paths:
        table.upsert(spark.range(0))
        assert not written_paths
        for key in (0, 1_000, 1_001):
            table.upsert(
                spark.range(key, key + 1).selectExpr(
                    "id", f"id = 0 AS {keyed.DELETED_COLUMN}"
                )
            )
    assert spark.read.parquet(*map(str, written_paths)).count() < 10

    reopened_table = keyed.KeyedTable(Folder(spark, str(tmp_path)), ["id"])
    assert sorted(collect_rows(reopened_table.read())) == [
        (key,) for key in range(1, 1_002)
    ]
    assert reopened_table.superseded() == list(map(str, written_paths[:-1]))


def test_key_range_filter_skips_files_between_distant_keys(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    table = keyed.KeyedTable(Folder(spark, str(tmp_path)), ["id"])
    table.replace(spark.range(80_000).repartition(5))
    batch_df = spark.createDataFrame([(3,), (79_000,), (None,)], "id bigint")
    filtered_df = table.read(key_range_filter(batch_df, "id"))
    assert sorted(collect_rows(filtered_df)) == [(3,), (79_000,)]
    assert count_scanned_rows(filtered_df) < 30_000


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    job = StreamJob(spark, "unused", str(tmp_path))
    schema = spark.range(0).schema
    job.append_batch("numbers", spark.range(2), 0)
    spark.range(5).write.parquet(str(tmp_path / "numbers" / "batch=1"))
    assert job.appended("numbers", schema).count() == 2


def test_release_deletes_only_checkpoints(spark, tmp_path):
    published_df = publish(spark.range(3), str(tmp_path), "numbers")
    checkpointed_df = checkpoint(published_df)
    release(published_df, checkpointed_df.select("id"))
    assert published_df.count() == checkpointed_df.count() == 3
    release(checkpointed_df)
    assert not Folder(spark, checkpointed_df.inputFiles()[0]).exists()


def test_scratch_tables_releases_checkpoints_unless_retained(spark):
    tables_before = list_intermediate_tables(spark)
    with scratch_tables():
        with scratch_tables() as retain:
            retained_df = retain(checkpoint(checkpoint(spark.range(3))))
        assert (
            retained_df.count(),
            len(list_intermediate_tables(spark) - tables_before),
        ) == (3, 1)
    assert list_intermediate_tables(spark) == tables_before


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
