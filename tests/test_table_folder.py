"""Tests for atomic table publishing and the shared scratch directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, substring

from tests.support import assert_same_rows, make_df
from wardflow import scratch
from wardflow.operators.align import SchemaMismatchError
from wardflow.sources.table_folder import (
    ConcurrentPublishError,
    PartitionSpec,
    TableFolder,
    publish_table,
)
from wardflow.streaming.runner import upsert


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "tables")


def make_key_value_df(spark, *rows):
    records = [{"key": key, "value": value} for key, value in rows]
    return make_df(spark, records, "key string, value int")


def test_tables_become_visible_atomically_on_publish(spark, folder):
    writer = TableFolder(spark, folder)
    writer.replace("first", make_key_value_df(spark, ("a", 1)))
    writer.replace("second", make_key_value_df(spark, ("b", 2)))
    with pytest.raises(FileNotFoundError, match="no table first"):
        TableFolder(spark, folder).read("first")

    assert writer.publish() == 1
    reader = TableFolder(spark, folder)
    assert_same_rows(
        reader.read("first").union(reader.read("second")), [("a", 1), ("b", 2)]
    )


def test_reader_snapshot_is_isolated_from_later_versions(spark, folder):
    publish_table(make_key_value_df(spark, ("a", 0)), folder, "numbers")
    early_reader = TableFolder(spark, folder)
    for value in range(1, 12):
        publish_table(make_key_value_df(spark, ("a", value)), folder, "numbers")

    assert_same_rows(early_reader.read("numbers"), [("a", 0)])
    assert_same_rows(TableFolder(spark, folder, version=3).read("numbers"), [("a", 2)])
    assert_same_rows(TableFolder(spark, folder).read("numbers"), [("a", 11)])


def test_partially_written_manifest_is_ignored(spark, folder):
    # Simulate a run that was interrupted while writing its manifest.
    Path(folder, "_manifests").mkdir(parents=True)
    Path(folder, "_manifests", ".f00d").write_text('{"tabl')
    assert TableFolder(spark, folder).version == 0
    publish_table(make_key_value_df(spark, ("a", 1)), folder, "numbers")
    assert TableFolder(spark, folder).version == 1


def test_concurrent_publish_rejects_stale_writer(spark, folder):
    stale_writer = TableFolder(spark, folder)
    stale_writer.replace("numbers", make_key_value_df(spark, ("slow", 1)))
    publish_table(make_key_value_df(spark, ("fast", 2)), folder, "numbers")
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish()
    assert_same_rows(TableFolder(spark, folder).read("numbers"), [("fast", 2)])


def test_append_allows_new_columns_but_rejects_type_mismatch(spark, folder):
    tables = TableFolder(spark, folder)
    tables.append("numbers", make_key_value_df(spark, ("a", 1)))
    tables.append(
        "numbers",
        make_df(spark, [{"note": "n", "KEY": "b"}], "note string, KEY string"),
    )
    with pytest.raises(SchemaMismatchError, match="value is bigint, expected int"):
        tables.append("numbers", make_df(spark, [{"value": 1}], "value long"))
    assert_same_rows(tables.read("numbers"), [("a", 1, None), ("b", None, "n")])


def test_route_creates_empty_table_when_no_rows_match(spark, folder):
    tables = TableFolder(spark, folder)
    columns_by_table = {"small": ["key"], "large": ["key", "value"]}
    tables.route(
        make_key_value_df(spark, ("a", 1), ("b", 2)), lit("small"), columns_by_table
    )
    assert_same_rows(tables.read("small"), [("a",), ("b",)])
    assert (
        tables.read("large").columns == ["key", "value"]
        and tables.read("large").isEmpty()
    )


def partition_by_initial() -> PartitionSpec:
    return PartitionSpec("initial", substring("key", 1, 1))


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_upsert_inserts_updates_and_deletes_keys(spark, folder, table_format):
    batches = [
        {"a": 1, None: 2, "never": None},
        {"b": 3, None: 4, "another": 7},
        {"a": None, "b": 5},
        {"a": 6, None: None},
        {"b": None},
    ]
    expected = {}
    for batch in batches:
        tables = TableFolder(spark, folder, table_format=table_format)
        changes_df = make_key_value_df(spark, *batch.items())
        upsert(
            changes_df,
            tables,
            "numbers",
            ["key"],
            partition_by_initial(),
            keep=col("value") > 0,
        )
        tables.publish()
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(TableFolder(spark, folder).read("numbers"), expected.items())
    assert all(
        file.endswith(table_format) for file in tables.read("numbers").inputFiles()
    )


def test_upsert_partitions_table_once_then_rewrites_only_affected_partitions(
    spark, folder
):
    tables = TableFolder(spark, folder)
    tables.replace("numbers", make_key_value_df(spark, ("a1", 1), ("b1", 1), ("c1", 1)))
    upsert(
        make_key_value_df(spark, ("a1", 2)),
        tables,
        "numbers",
        ["key"],
        partition_by_initial(),
    )
    old_locations = tables.locations("numbers")
    upsert(
        make_key_value_df(spark, ("b2", 3)),
        tables,
        "numbers",
        ["key"],
        partition_by_initial(),
    )
    assert [
        partition
        for partition, _ in tables.locations("numbers").items() - old_locations.items()
    ] == ["b"]
    assert_same_rows(
        tables.read("numbers"), [("a1", 2), ("b1", 1), ("b2", 3), ("c1", 1)]
    )
    with pytest.raises(ValueError, match="not read"):
        tables.replace_parts(
            "numbers",
            partition_by_initial(),
            ["a"],
            make_key_value_df(spark, ("c2", 1)),
        )


def test_table_folder_is_readable_after_move(spark, folder, tmp_path):
    publish_table(make_key_value_df(spark, ("a", 1)), folder, "numbers")
    new_path = Path(folder).rename(tmp_path / "another place")
    assert_same_rows(TableFolder(spark, str(new_path)).read("numbers"), [("a", 1)])


def test_scratch_path_is_under_configured_checkpoint_dir():
    session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs://shared/scratch/"})
    assert scratch.new_scratch_path(session, "job").startswith(
        "hdfs://shared/scratch/wardflow/job-"
    )


def test_staging_removes_only_its_own_files(spark, tmp_path, monkeypatch):
    (tmp_path / "theirs").write_text("kept")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with scratch.staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["theirs"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
