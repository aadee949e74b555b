"""Tests for atomic table commits and idempotent batch writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import values
from wardlake.sources import store as store_module
from wardlake.sources.scratch import Scratch, get_checkpoint_dir
from wardlake.sources.store import TableStore


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(data, "file string, value int")


def test_replace_preserves_earlier_snapshots_and_column_order(store, rows):
    before = store.replace("t", rows(("007", 1)), partition_by=["file"])
    after = store.replace("t", rows(("b", 2), ("a", 3)), cluster_by=["file"])
    assert values(before) == [("007", 1)]
    assert values(after) == [("a", 3), ("b", 2)]


def test_empty_table_preserves_columns(store, rows):
    assert store.replace("t", rows(), partition_by=["file"]).columns == [
        "file",
        "value",
    ]
    assert store.read("t").isEmpty()
    assert store.find("other") is None


def test_failed_write_leaves_table_unchanged(spark, store, rows):
    store.replace("t", rows(("a", 1)))
    failing_df = rows(("b", 2), ("c", 0)).withColumn(
        "value", (4 / F.col("value")).cast("int")
    )
    for write in (store.replace, store.append):
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            write("t", failing_df)
    assert values(TableStore(spark, store.folder.uri).read("t")) == [("a", 1)]


def test_append_deletes_only_existing_rows_with_matching_keys(store, rows):
    store.replace(
        "t",
        rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)),
        partition_by=["file"],
    )
    (original_dir,) = store.folders_in_use("t")
    store.append(
        "t", rows(("a", 5)), clearing=rows(("a", 0), ("b", 0), (None, 0)).select("file")
    )
    assert values(store.append("t", rows(("b", 6)))) == [("a", 5), ("b", 6), ("c", 3)]
    assert values(store.spark.read.parquet(*store.folders_in_use("t"))) == [
        ("a", 5),
        ("b", 6),
        ("c", 3),
    ]
    assert store.superseded_folders("t") == [original_dir]


def test_small_appends_are_compacted(spark, store, rows):
    for i in range(20):
        store.append("t", rows(("a", i)).coalesce(1))
        assert len(store.folders_in_use("t")) <= store_module.MAX_SMALL_FOLDERS
    reopened = TableStore(spark, store.folder.uri)
    assert reopened.version("t") == 20
    assert sorted(values(reopened.read("t"), "value")) == list(range(20))


def test_large_table_reads_and_rewrites_only_affected_buckets(store, rows, monkeypatch):
    store.append("t", rows(*((f"file{i}", i) for i in range(40_000))), key="file")
    monkeypatch.setattr(store_module, "FOLDER_BYTES", 100_000)
    store.append("t", rows((None, -1)), key="file")
    dirs_before = store.folders_in_use("t")

    updates_df = rows(("file7", 70))
    assert (
        store.append("t", updates_df, clearing=updates_df.select("file")).count()
        == 40_001
    )
    assert (
        len(dirs_before) > 4
        and len(set(store.folders_in_use("t")) - set(dirs_before)) == 1
    )
    pruned_df = store.find("t", near=updates_df)
    assert pruned_df.count() < 10_000 and values(
        pruned_df.filter("file = 'file7'")
    ) == [("file7", 70)]
    assert store.find("t", near=rows()).isEmpty()


def test_appends_can_delete_by_different_key_columns(store, rows):
    store.append("t", rows(("a", 1), ("b", 1), ("b", 2)))
    store.append("t", rows(), clearing=rows(("a", 0)).select("file"))
    assert values(store.append("t", rows(), clearing=rows(("b", 1)))) == [("b", 2)]


def test_append_rejects_schema_mismatch(store, rows):
    store.append("t", rows(("a", 1)))
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", rows(("a", 1)).withColumnRenamed("value", "amount"))


def test_batch_replay_is_idempotent_after_intervening_write(store, rows):
    store.for_batch("stream", 0).append("t", rows(("a", 1)))
    store.replace("t", store.read("t"))
    store.for_batch("stream", 0).append("t", rows(("a", 1)))
    assert values(store.for_batch("stream", 1).append("t", rows(("b", 2)))) == [
        ("a", 1),
        ("b", 2),
    ]


def test_commit_is_never_overwritten(store):
    store.folder.add_text("note", "first")
    with pytest.raises(FileExistsError):
        store.folder.add_text("note", "second")
    assert store.folder.read_text("note") == "first"


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, scratch, rows
):
    other_df = scratch.hold(rows(("a", 1)))
    with Scratch(spark) as inner_scratch:
        inner_scratch.hold(rows(("b", 2)))
        scratch_dir = Path(inner_scratch.new_path("x").removeprefix("file:")).parent
        assert scratch_dir.exists()
        assert scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_dir.exists()
    assert values(other_df) == [("a", 1)]
