"""Tests for atomic multi-table publishing and scratch storage of intermediate results."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wardstar.errors import ConfigurationError, PublishConflictError
from wardstar.session import run_concurrently, get_shared_root
from wardstar.sources.scratch import materialize, scratch_scope
from wardstar.sources.store import TableStore
from wardstar.sources.tables import TableFolder, create_views


def test_draft_is_not_visible_until_published(spark, store):
    first_snapshot = store.replace_tables(
        {"beds": spark.range(1), "wards": spark.range(1)}
    )
    draft = store.draft()
    draft.append("beds", spark.range(5, 6))
    draft.replace("wards", spark.range(7, 8))
    assert_same_rows(store.snapshot()["beds"], [(0,)])
    assert_same_rows(draft.added("beds"), [(5,)])

    draft.publish()
    assert_same_rows(store.snapshot()["beds"], [(0,), (5,)])
    assert_same_rows(store.snapshot()["wards"], [(7,)])
    assert_same_rows(store.snapshot(first_snapshot.version)["wards"], [(0,)])
    assert store.unused_folders() == list(first_snapshot.stored["wards"].folders)


def test_unused_folders_lists_only_unreferenced_partition_of_split(spark, store):
    draft = store.draft()
    used_partition, unused_partition = draft.split(
        "beds", spark.range(2), F.col("id"), ["0", "1"]
    )
    draft.replace("beds", used_partition)
    draft.publish()
    assert store.unused_folders() == list(unused_partition.folders)


def test_publishing_stale_draft_raises_conflict(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("beds", spark.range(1))
    store.replace_tables({"beds": spark.range(1, 2)})
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert_same_rows(store.snapshot()["beds"], [(1,)])


def test_replace_tables_publishes_nothing_if_any_write_fails(spark, store):
    with pytest.raises(Exception, match="out of beds"):
        store.replace_tables(
            {
                "wards": spark.range(1),
                "beds": spark.range(1).filter("raise_error('out of beds') = id"),
            }
        )
    assert not store.snapshot()


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.replace_tables({"beds": spark.range(2)})
    copy_path = shutil.copytree(tmp_path / "store", tmp_path / "a copy")
    beds_df = TableStore(spark, str(copy_path)).snapshot()["beds"]
    assert beds_df.count() == 2 and all(
        "copy/data/" in file for file in beds_df.inputFiles()
    )


def test_published_tables_support_batch_and_sql_but_not_streaming(spark, store):
    store.replace_tables({"beds": spark.range(3)})
    tables = TableFolder(spark, store.location)
    create_views(tables)
    assert list(tables) == ["beds"]
    assert spark.sql("SELECT sum(id) FROM beds").first()[0] == 3
    with pytest.raises(ConfigurationError):
        tables.stream("beds")


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_root(spark)).path
        )
    assert not file.exists() and unscoped_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared/wardstar"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
