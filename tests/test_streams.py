"""Streaming jobs: final results equal the batch queries, including restarts and split baskets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from compare import assert_same, rows_of

from cartograph.plans import catalog as c
from cartograph.plans import forecast as f
from cartograph.plans import storefront as sf
from cartograph.plans import streams
from cartograph.streaming import jobs
from cartograph.streaming.pairs import incremental_pair_counts


def _split(src: str, name: str, parts: int, shuffle: bool = False) -> str:
    """Copy a table as ``parts`` files in arrival order (slices of its rows) with increasing mtimes."""
    folder = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    table = pq.read_table(src)
    if shuffle:
        table = table.take(list(reversed(range(table.num_rows))))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _base() -> str:
    return tempfile.mkdtemp(prefix="run-state-", dir="/tmp")


def test_popularity_stream_equals_batch(spark, sf001):
    assert_same(streams.popularity_stream(spark, sf001), sf001, sf.POPULARITY_SQL)


def test_weekly_stream_equals_batch_with_first_date_origin(spark, sf001):
    assert_same(streams.weekly_sales_stream(spark, sf001), sf001, f.WEEKLY_SALES_SQL)


def test_sales_of_one_batch_are_not_counted_again(spark, sf0001):
    stored = streams.weekly_sales_stream(spark, sf0001)
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()


def test_cart_stream_with_late_and_repeated_events(spark, sf001):
    folder = _split(os.path.join(sf001, "cart_events.parquet"), "cart_events", 4, shuffle=True)
    got = jobs.running_cart_lines(spark, folder, _base())
    assert_same(got, sf001, c.CART_LINES_SQL)


def test_pair_counts_survive_restart_and_split_baskets(spark, sf001):
    folder = _split(os.path.join(sf001, "basket_lines.parquet"), "basket_lines", 5)
    base = _base()
    first = tempfile.mkdtemp(prefix="run-part-", dir="/tmp")
    names = sorted(os.listdir(folder))
    for name in names[:2]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    incremental_pair_counts(spark, first, base)
    for name in names[2:]:
        os.link(os.path.join(folder, name), os.path.join(first, name))
    got = incremental_pair_counts(spark, first, base)
    assert_same(got, sf001, sf.ITEM_PAIR_COUNTS_SQL)
    again = incremental_pair_counts(spark, first, base)
    assert rows_of(again) == rows_of(got)


def test_change_log_compaction_keeps_latest_rows(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from cartograph.streaming import changelog

    table = os.path.join(_base(), "t")
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    expected = {}
    for batch_id in range(7):
        rows = [(f"k{(batch_id * 3 + j) % 5}", batch_id * 10 + j) for j in range(3)] + [(None, batch_id)]
        for key, value in rows:
            expected[key] = value
        changelog.write_batch(spark.createDataFrame(rows, schema), batch_id, table, ["k"], schema, compact_every=3)
    got = {r.k: r.v for r in changelog.current(spark, table, ["k"], schema).collect()}
    assert got == expected
    assert os.path.isdir(table + "__snapshot/version=5")


def test_replayed_batch_and_compaction_leave_pair_counts_right(spark):
    """Baskets made up for the test: a null item, repeated lines and one basket spread over all batches."""
    from cartograph.operators.baskets import basket_items, item_pairs
    from cartograph.streaming.pairs import merge_batch, stored_pairs

    schema = "customer_id long, item_id string, updated_date timestamp_ntz"
    noon = dt.datetime(2031, 3, 4, 12)
    batches = [[(1, "x", noon), (1, "x", noon), (2, "y", None)], [(1, "y", noon), (2, None, None), (3, "x", noon)],
               [(1, "x", noon), (1, None, noon), (2, "y", None)], [(None, "x", None), (None, "z", None), (1, "z", noon)]]
    base, seen = _base(), []
    for batch_id, rows in enumerate(batches):
        seen += rows
        for _ in range(2):  # as after a stop between the writes and the stream's own progress record
            merge_batch(spark, spark.createDataFrame(rows, schema), batch_id, base, compact_every=2)
        expected = item_pairs(basket_items(spark.createDataFrame(seen, schema)))
        assert rows_of(stored_pairs(spark, base)) == rows_of(expected)
    assert os.path.isdir(f"{base}/pairs__snapshot/version=3")


def test_waiting_files_share_a_batch(spark, sf001):
    """A backlog of small files is read in one batch, with the same result as a batch for each file."""
    lines = _split(os.path.join(sf001, "basket_lines.parquet"), "basket_lines", 6)
    events = _split(os.path.join(sf001, "cart_events.parquet"), "cart_events", 6, shuffle=True)
    for run, folder, log, sql in ((jobs.running_popularity, lines, "counts", sf.POPULARITY_SQL),
                                  (jobs.running_weekly_sales, lines, "weekly", f.WEEKLY_SALES_SQL),
                                  (jobs.running_cart_lines, events, "lines", c.CART_LINES_SQL),
                                  (incremental_pair_counts, lines, "pairs", sf.ITEM_PAIR_COUNTS_SQL)):
        for files_per_batch, batches in ((None, 1), (3, 2)):
            base = _base()
            assert_same(run(spark, folder, base, files_per_batch=files_per_batch), sf001, sql)
            assert spark.read.parquet(f"{base}/{log}").select("batch_id").distinct().count() == batches


def test_pair_log_has_each_pair_once(spark):
    """Baskets made up for the test: a late item whose id comes first, and a null item."""
    from cartograph.streaming.pairs import merge_batch, stored_pairs

    schema = "customer_id long, item_id string, updated_date timestamp_ntz"
    noon, base = dt.datetime(2031, 3, 4, 12), _base()
    for batch_id, rows in enumerate([[(1, "m", noon), (1, "z", noon)], [(1, "b", noon), (1, None, noon)]]):
        merge_batch(spark, spark.createDataFrame(rows, schema), batch_id, base)
    log = [(r.a, r.b) for r in spark.read.parquet(f"{base}/pairs").collect()]
    assert sorted(log, key=str) == sorted([("m", "z"), ("b", "m"), ("b", "z"), (None, "b"), (None, "m"), (None, "z")], key=str)
    assert stored_pairs(spark, base).count() == 12
