"""Stored tables: merging the same input again changes nothing."""

from __future__ import annotations

from collections import Counter

from termsift.operators import partial
from termsift.operators.versions import merge_latest
from termsift.plans import maintenance, training
from termsift.plans.validation import normalise_label
from termsift.sources.snapshots import SnapshotTable
from termsift.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_partial_counts_merge_is_idempotent(spark, data_root, scratch_dir):
    rows = read_table(spark, f"{data_root}/odd", "partial_counts")
    store = SnapshotTable(spark, f"{scratch_dir}/counts")
    first = partial.merge_into(store, rows)
    assert first == 1
    once = store.read("data").collect()
    # After a restart the same batches arrive again: nothing is added.
    assert partial.merge_into(store, rows) is None
    assert_same_rows(store.read("data").collect(), once)
    assert_same_rows(once, partial.merged_counts(rows).collect())


def test_partial_counts_merge_in_two_batches(spark, data_root, scratch_dir):
    rows = read_table(spark, f"{data_root}/odd", "partial_counts")
    store = SnapshotTable(spark, f"{scratch_dir}/counts")
    ids = sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())
    half = ids[len(ids) // 2]
    partial.merge_into(store, rows.where(rows.batch_id < half))
    partial.merge_into(store, rows)
    assert_same_rows(store.read("data").collect(), partial.merged_counts(rows).collect())


def test_latest_versions_merge_again_changes_nothing(spark, data_root, scratch_dir):
    reviews = read_table(spark, f"{data_root}/odd", "reviews")
    store = SnapshotTable(spark, f"{scratch_dir}/latest")
    maintenance.upsert_latest(store, reviews)
    once = store.read("data").collect()
    maintenance.upsert_latest(store, reviews)
    assert_same_rows(store.read("data").collect(), once)
    assert_same_rows(merge_latest(None, reviews).collect(), once)


def test_prepared_corpus_has_one_spelling_per_category(spark, data_root, scratch_dir):
    latest = {}
    for r in read_table(spark, f"{data_root}/odd", "reviews").collect():
        if r.review_id not in latest or r.arrived_at > latest[r.review_id].arrived_at:
            latest[r.review_id] = r
    usable = [r for r in latest.values() if r.review_text is not None and r.category is not None]
    carried = Counter(r.category for r in usable)
    chosen = {}
    for label in sorted(carried, key=lambda c: (-carried[c], c)):
        chosen.setdefault(normalise_label(label), label)
    want = [(r.review_id, r.category, chosen[normalise_label(r.category)], r.review_text) for r in usable]
    assert_same_rows(training.prepare_corpus(spark, f"{data_root}/odd", f"{scratch_dir}/corpus").collect(), want)
    aside = spark.read.parquet(f"{scratch_dir}/corpus/set_aside")
    assert aside.count() == len(latest) - len(usable)
    assert {r.reason for r in aside.collect()} <= {"no text", "no category"}
