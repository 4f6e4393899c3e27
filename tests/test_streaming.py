"""Streaming jobs: results after each run equal the batch jobs over the rows
landed so far, and a restart from the checkpoint counts every row once."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from termsift.operators import partial
from termsift.operators.versions import latest_versions
from termsift.plans import corpora
from termsift.plans.presence import presence_top_terms
from termsift.sources import jsonl
from termsift.sources.snapshots import SnapshotTable
from termsift.sources.tables import read_table
from termsift.streaming import counts as SC
from termsift.streaming import records as SR
from termsift.streaming import runner
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def land(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``folder/name``: one arrival."""
    staging = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = glob.glob(f"{staging}/out/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    shutil.move(part, f"{folder}/{name}")


def parts(df, n: int, col: str = "review_id"):
    return [df.where(F.pmod(F.col(col), F.lit(n)) == i) for i in range(n)]


def test_latest_versions_in_any_order(spark, small, scratch_dir):
    reviews = read_table(spark, small, "reviews")
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    arrived = F.col("arrived_at")
    # Newest records land first: the merge must still keep the latest version.
    newest_first = [reviews.where(arrived >= "2013-06-01"),
                    reviews.where((arrived >= "2012-01-01") & (arrived < "2013-06-01")),
                    reviews.where(arrived < "2012-01-01")]
    for i, piece in enumerate(newest_first):
        land(piece, landing, f"part-{i}.parquet")
        stream = runner.read_stream_files(spark, landing, "reviews", max_files_per_trigger=1)
        SR.keep_latest_versions(stream, out).awaitTermination()
    got = SnapshotTable(spark, f"{out}/table").read("data")
    assert_same_rows(got.collect(), latest_versions(reviews).collect())


def test_partial_counts_merge_restart(spark, small, scratch_dir):
    rows = read_table(spark, small, "partial_counts")
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for i, piece in enumerate(parts(rows, 3, "batch_id")):
        land(piece, landing, f"part-{i}.parquet")
        stream = runner.read_stream_files(spark, landing, "partial_counts")
        SC.keep_merged_partial_counts(stream, out).awaitTermination()
    got = SnapshotTable(spark, f"{out}/table").read("data")
    assert_same_rows(got.collect(), partial.merged_counts(rows).collect())


def test_review_lines_ingest_per_file(spark, small, scratch_dir):
    lines = read_table(spark, small, "review_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for i, name in enumerate(names):
        land(lines.where(F.col("file_name") == name), landing, f"file-{i}.parquet")
    stream = runner.read_stream_files(spark, landing, "review_lines", max_files_per_trigger=1)
    SR.keep_ingesting_lines(stream, out).awaitTermination()
    classified = jsonl.classify(lines)
    assert_same_rows(SR.read_ingested(spark, out).collect(),
                     jsonl.records(classified).collect())
    assert_same_rows(SR.read_quarantine(spark, out).collect(),
                     jsonl.quarantine(classified).collect())


def test_monthly_top_terms_match_each_closed_month(spark, small, scratch_dir):
    raw = read_table(spark, small, "reviews")
    reviews = (raw.where(F.col("review_text").isNotNull() & F.col("category").isNotNull())
               .select(F.col("review_text").alias("text"), "category", "review_time"))
    stop = corpora.stopword_list(spark, small, corpora.REVIEW_STOPWORDS)
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    years = [2010, 2011, 2012, 2013, 2014]
    # Files arrive in time order, so no review is late.
    for year in years:
        land(raw.where(F.year("review_time") == year), landing, f"year-{year}.parquet")
        stream = (runner.read_stream_files(spark, landing, "reviews")
                  .where(F.col("review_text").isNotNull() & F.col("category").isNotNull())
                  .select(F.col("review_text").alias("text"), "category", "review_time"))
        SC.keep_monthly_top_terms(stream, stop, out).awaitTermination()
    got = SC.read_monthly_top_terms(spark, out)
    months = [r.month for r in got.select("month").distinct().collect()]
    assert "2014-12" not in months and len(months) >= 48
    for month in sorted(months)[:3] + sorted(months)[-2:]:
        docs = reviews.where(F.date_format("review_time", "yyyy-MM") == month)
        want = presence_top_terms(docs, stop)
        assert_same_rows(got.where(F.col("month") == month).drop("month").collect(),
                         want.collect())


def test_replayed_batches_count_once(spark, small, scratch_dir):
    """A micro-batch run again after a failure (same id) must not add twice."""
    rows = read_table(spark, small, "partial_counts")
    first, second = parts(rows, 2, "batch_id")
    store = SnapshotTable(spark, f"{scratch_dir}/counts")
    SC.add_partial_counts(store, first, 0)
    SC.add_partial_counts(store, second, 1)
    SC.add_partial_counts(store, second, 1)
    SC.add_partial_counts(store, first, 0)
    SC.add_partial_counts(store, second, 1)
    assert store.latest() == 2
    assert_same_rows(store.read("data").collect(), partial.merged_counts(rows).collect())


def files_under(folder: str) -> dict[str, float]:
    return {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(path)}


def test_one_key_rewrites_one_bucket_and_a_replay_nothing(spark, scratch_dir):
    store = SnapshotTable(spark, f"{scratch_dir}/counts")
    many = spark.createDataFrame([("a", f"t{i}", 1) for i in range(200)], "category string, term string, a long")
    SC.upsert_counts(store, many, 0)
    SC.upsert_counts(store, many.where("term = 't7'").withColumn("a", F.lit(9).cast("long")), 1)
    assert len(glob.glob(f"{scratch_dir}/counts/v=000000000002/data/_bucket=*")) == 1
    assert store.read().where("a = 9").count() == 1 and store.read().count() == 200
    before = files_under(scratch_dir)
    SC.upsert_counts(store, many.limit(3), 1)
    assert files_under(scratch_dir) == before


def test_only_two_snapshots_are_kept(spark, scratch_dir):
    store = SnapshotTable(spark, f"{scratch_dir}/counts", buckets=1)
    for i in range(5):
        SC.upsert_counts(store, spark.createDataFrame([("a", "t", i)], "category string, term string, a long"), i)
    assert [r.a for r in store.read().collect()] == [4] and [r.a for r in store.read(version=4).collect()] == [3]
    assert len(glob.glob(f"{scratch_dir}/counts/v=*/data/_bucket=*/*.parquet")) == 2
