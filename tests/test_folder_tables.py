"""Tables stored as folders of part files give the same results as single files; jobs can be called again."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import assert_same, rows_of

from cartograph.plans import catalog, recommend, storefront
from cartograph.sources import read_latest
from cartograph.streaming import jobs
from cartograph.streaming.pairs import incremental_pair_counts


def test_popularity_stream_reads_a_folder_table(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-parts-", dir="/tmp")
    lines = spark.read.parquet(f"{sf0001}/basket_lines.parquet")
    lines.repartition(3).write.parquet(f"{folder}/basket_lines.parquet")
    assert_same(jobs.running_popularity(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp")), sf0001, storefront.POPULARITY_SQL)


def test_newest_snapshot_may_be_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-snapshots-", dir="/tmp")
    for k, name in enumerate(("items-1.parquet", "items-2.parquet", "others.parquet")):
        spark.range(k * 10, k * 10 + 6, 1, 3).write.parquet(f"{folder}/{name}")
        for part in os.listdir(f"{folder}/{name}"):
            os.utime(f"{folder}/{name}/{part}", (1_000_000 + k, 1_000_000 + k))
    assert sorted(r.id for r in read_latest(spark, folder, "items*.parquet").collect()) == list(range(10, 16))


def test_pairs_take_a_first_undated_line_in_a_later_batch(spark):
    folder, base = (tempfile.mkdtemp(prefix="run-pairs-", dir="/tmp") for _ in range(2))
    day = dt.datetime(2031, 3, 3, 9)
    for k, rows in enumerate(([(1, "a", day, "s"), (1, "b", day, "s")], [(1, "a", None, "s"), (1, "c", None, "s")])):
        spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/basket_lines_{k}.parquet")
        found = rows_of(incremental_pair_counts(spark, folder, base))
    assert len(found) == 4


def test_storefront_job_leaves_product_columns_alone(spark, sf0001):
    before = storefront.products_job(spark, sf0001).columns
    for _ in range(2):
        recommend.storefront_recommendations_job(spark, sf0001, item_ids=["none"]).count()
    assert storefront.products_job(spark, sf0001).columns == before


def test_searches_without_results_match_as_reported(spark, sf0001):
    assert_same(catalog.search_zero_results(spark, sf0001), sf0001, catalog.SEARCH_ZERO_RESULTS_SQL)
