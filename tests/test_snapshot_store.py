"""The bucketed snapshot: merges, readers in use, and stops between its steps."""

import pytest
from pyspark.sql import functions as F

from newsflow.operators import store as st
from newsflow.session import new_work_dir
from newsflow.sources import fs
from newsflow.sources.snapshot_store import SnapshotStore

from .test_store_and_ingest import puts_df


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, new_work_dir(spark, "test-snapshot"), buckets=4)


def made_up_puts(spark, first=0):
    """Puts of ten keys, each with some of its cells; later ones may be of an older version."""
    return puts_df(spark, [(first + i, f"k{i % 10}", 100 + (first + i) * 7 % 50, {"title": f"t{first + i}", "score": str(i) if i % 3 else None})
                           for i in range(30)])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_batches_equal_one_snapshot_of_all_puts(spark, store):
    assert store.read().count() == 0
    a, b = made_up_puts(spark), made_up_puts(spark, 30)
    for batch_id, puts in ((0, b), (1, a), (1, a), (0, b)):  # The last two are tried again.
        store.merge(puts, batch_id)
    assert rows(store.read()) == rows(st.compact_snapshot(a.unionByName(b)))


def test_a_batch_writes_only_the_buckets_it_touches(spark, store):
    store.merge(made_up_puts(spark), 0)
    before = store._newest()[1]["folders"]
    store.merge(puts_df(spark, [(99, "k1", 999, {"title": "new"})]), 1)
    after = store._newest()[1]["folders"]
    assert len(before) > 1 and sum(before[b] != after[b] for b in after) == 1
    assert store.clean() == 1 and store.clean() == 0
    assert store.versions_kept().filter("versions_kept != 1").count() == 0 and store.versions_kept().count() == 10


def test_versions_in_use_stay_until_their_reader_is_done(spark, store):
    store.merge(made_up_puts(spark), 0)
    with store.reader() as old:
        before = rows(old)
        store.merge(made_up_puts(spark, 30), 1)
        assert store.clean() == 0 and rows(old) == before
    assert store.clean() > 0 and store.leftovers() == []
    assert rows(store.read()) != before and store.read().count() == 10


def test_stops_between_writing_committing_and_cleaning(spark, store, monkeypatch):
    store.merge(made_up_puts(spark), 0)
    before = rows(store.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(fs, "write_once", lambda *a: (_ for _ in ()).throw(InterruptedError("made up for the test")))
        with pytest.raises(InterruptedError):
            store.merge(made_up_puts(spark, 30), 1)
    # The batch never committed: readers see the version before it, and cleaning keeps that.
    assert rows(store.read()) == before and store.clean() == 0
    store.merge(made_up_puts(spark, 30), 1)
    again = SnapshotStore(spark, store.data.removesuffix("/data"))
    assert again.buckets == 64 and again._newest()[1]["buckets"] == 4
    again.clean()
    assert rows(again.read()) == rows(st.compact_snapshot(made_up_puts(spark).unionByName(made_up_puts(spark, 30))))
    assert again.versions_kept().agg(F.max("versions_kept")).first()[0] == 1


def test_folders_of_another_process_are_listed_and_kept(spark, store, monkeypatch):
    store.merge(made_up_puts(spark), 0)
    monkeypatch.setattr(fs, "_MADE", set())
    store.merge(made_up_puts(spark, 30), 1)
    assert store.clean() == 0 and len(store.leftovers()) > 0
