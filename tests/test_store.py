from __future__ import annotations

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderlog.plans.compaction import compact, unused_folders
from orderlog.schema import BIGINT, TEXT, Table
from orderlog.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchSpace,
    get_checkpoint_dir,
)
from orderlog.storage.store import (
    ConcurrentCommitError,
    Store,
    append,
    delete,
    truncate,
    upsert,
)
from tests.samples import make_df

NOTES = Table.of("notes", key=("id",), id=BIGINT, text=TEXT)
OTHER = Table.of("other", id=BIGINT, text=TEXT)


@pytest.fixture
def write(spark, store):
    def commit(operation, *rows):
        return store.commit(
            store.snapshot(), [operation(NOTES, make_df(spark, NOTES, rows))]
        )

    return commit


def test_upserts_and_deletes_supersede_earlier_rows(spark, store, write):
    first_snapshot = write(append, (1, "a"), (2, "b"), (3, "c"), (None, "d"))
    write(upsert, (1, "A"), (None, "D"), (4, "E"))
    write(delete, (2,), (4,))
    last_snapshot = write(append, (2, "again"))

    reopened_store = Store(spark, store.root)
    assert dict(reopened_store.read(NOTES).collect()) == {
        1: "A",
        2: "again",
        3: "c",
        None: "D",
    }
    assert (
        reopened_store.read(NOTES).count()
        == reopened_store.snapshot(1).read(NOTES).count()
        == 4
    )
    assert dict(last_snapshot.gained_since(first_snapshot, NOTES).collect()) == {
        1: "A",
        2: "again",
        None: "D",
    }
    assert dict(last_snapshot.lost_since(first_snapshot, NOTES).collect()) == {
        1: "a",
        2: "b",
        None: "d",
    }


def test_failed_commit_leaves_tables_and_marks_unchanged(spark, store):
    valid_df = make_df(spark, NOTES, [(1, "a")])
    failing_df = spark.range(1).withColumn("text", F.raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            store.snapshot(),
            [append(NOTES, valid_df), append(OTHER, failing_df)],
            {"line": 1},
        )
    assert store.read(NOTES).count() == 0
    assert store.snapshot().marks == {}


def test_commit_from_stale_snapshot_is_rejected(spark, store, write):
    stale_snapshot = store.snapshot()
    write(append, (1, "a"))
    with pytest.raises(ConcurrentCommitError):
        Store(spark, store.root).commit(stale_snapshot, [truncate(NOTES)])
    assert store.read(NOTES).count() == 1


def test_external_files_are_never_modified(spark, store, write, tmp_path):
    external_dir = tmp_path / "given"
    make_df(spark, NOTES, [(1, "a"), (2, "b")]).write.parquet(str(external_dir))
    original_files = {path: path.read_bytes() for path in external_dir.iterdir()}
    store.adopt({NOTES: str(external_dir)})
    write(delete, (1,))
    assert store.read(NOTES).collect() == [(2, "b")]
    store.commit(store.snapshot(), [truncate(NOTES)])
    assert store.read(NOTES).count() == 0
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_files


@pytest.mark.parametrize(("small_bytes", "parts_left"), [(50_000, 3), (math.inf, 1)])
def test_compaction_preserves_rows(spark, store, write, small_bytes, parts_left):
    large_df = spark.range(5000).withColumn("text", F.sha1(F.col("id").cast("string")))
    store.commit(store.snapshot(), [append(NOTES, large_df)])
    write(upsert, (1, "A"))
    write(delete, (1,), (2,))
    write(append, (2, "again"), (-1, "new"))
    write(upsert, (-1, "settled by the merge"))
    expected_rows = sorted(store.read(NOTES).collect())

    compact(store, [NOTES], max_parts=2, small_bytes=small_bytes)

    snapshot = store.snapshot()
    assert len(snapshot.parts(NOTES)) == parts_left
    assert snapshot.scan(NOTES, snapshot.parts(NOTES)).filter("id = -1").count() == 1
    assert sorted(store.read(NOTES).collect()) == expected_rows


def test_unused_folders_lists_expired_and_orphaned_parts(store, write, crash):
    old_snapshot = write(append, (1, "a"))
    store.commit(old_snapshot, [truncate(NOTES)])
    crash()
    with pytest.raises(OSError):
        write(append, (2, "may still be running"))
    assert unused_folders(store) == [
        old_snapshot.path(NOTES, *old_snapshot.parts(NOTES))
    ]
    assert unused_folders(store, keep_versions=2) == []
    write(append, (2, "b"))
    assert len(unused_folders(store)) == 2


def test_scratch_space_cleans_up_only_its_own_checkpoint_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    with ScratchSpace(spark) as scratch:
        staged = scratch.stage(spark.range(5), top=F.max("id"))
        scratch_dir = Path(urlparse(scratch.root).path)
        assert (staged.count, staged.observed, scratch_dir.parent) == (
            5,
            {"top": 4},
            checkpoint_dir,
        )
    assert checkpoint_dir.exists() and not scratch_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
