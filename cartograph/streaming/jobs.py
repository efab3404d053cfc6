"""Streaming jobs: running popularity, weekly sales, cart lines and incremental item pair counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cartograph.functions import trim_ws
from cartograph.operators.forecast import week_of
from cartograph.streaming import changelog

LINE_SCHEMA = StructType([StructField("customer_id", LongType()), StructField("item_id", StringType()),
                          StructField("updated_date", TimestampNTZType()), StructField("location", StringType())])
CART_SCHEMA = StructType([StructField("cart_id", StringType()), StructField("seq", LongType()),
                          StructField("item_id", StringType()), StructField("action", StringType()),
                          StructField("customer_id", LongType()), StructField("event_ts", TimestampNTZType())])
WEEK_ORIGIN = dt.date(2031, 3, 3)
BATCH_BYTES = 1 << 30  # files that wait together are read in batches of this size


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Tables of ``folder`` matching ``pattern``, single files or folders of part files, as a stream.

    Files come oldest first, BATCH_BYTES at a time, or ``files_per_batch``. A batch has a fixed cost (its progress
    record, state and stored changes), so a backlog of many small files must not take a batch for each.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def running_popularity(spark: SparkSession, lines_folder: str, base: str, pattern: str = "basket_lines*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Units sold per item, kept current while line files arrive; returns the current counts.

    The running count per item lives in the streaming state store; each micro-batch writes the items
    it changed to the stored change log ``base/counts``.
    """
    table = f"{base}/counts"
    counts = (file_stream(spark, lines_folder, pattern, LINE_SCHEMA, files_per_batch)
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("purchase_count")))
    schema = StructType([StructField("item_id", StringType()), StructField("purchase_count", LongType())])
    keys = ["item_id"]
    _run(counts, lambda df, bid: changelog.write_batch(df, bid, table, keys, schema), f"{base}/checkpoint")
    return changelog.current(spark, table, keys, schema)


def running_weekly_sales(spark: SparkSession, lines_folder: str, base: str, origin: dt.date = WEEK_ORIGIN,
                         pattern: str = "basket_lines*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Units per (location, item_id, week) from a fixed week origin, kept current while files arrive.

    Late lines still count. There are far more series and weeks than items, so their counts are not held in memory:
    each batch stores what it adds to ``base/weekly``, and a replayed batch replaces what it stored before.
    """
    table = f"{base}/weekly"
    sold = (file_stream(spark, lines_folder, pattern, LINE_SCHEMA, files_per_batch)
            .where(F.col("updated_date").isNotNull())
            .select("location", "item_id", week_of(F.to_date("updated_date"), F.lit(origin)).alias("week")))
    schema = StructType([StructField("location", StringType()), StructField("item_id", StringType()),
                         StructField("week", LongType()), StructField("qty", LongType())])
    keys = ["location", "item_id", "week"]

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("qty"))
        changelog.write_batch(counts, batch_id, table, keys, schema, additive=True)

    _run(sold, add, f"{base}/checkpoint", output_mode="append")
    return changelog.current(spark, table, keys, schema, additive=True)


def running_cart_lines(spark: SparkSession, events_folder: str, base: str, pattern: str = "cart_events*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Every cart's current lines while events arrive late, out of order and repeated.

    State per (cart, item): the last remove's seq and the set of add seqs. A repeated event adds the same
    seq again (a set) and a late remove moves the cut-off, so the units (adds after the last remove)
    are exact whatever the arrival order. No event is dropped for lateness.
    """
    table = f"{base}/lines"
    action = F.lower(trim_ws(F.col("action")))
    events = (file_stream(spark, events_folder, pattern, CART_SCHEMA, files_per_batch)
              .select("cart_id", "seq", "item_id", action.alias("action"))
              .where(F.col("action").isin("add", "remove") & F.col("item_id").isNotNull()))
    state = events.groupBy("cart_id", "item_id").agg(
        F.max(F.when(F.col("action") == "remove", F.col("seq"))).alias("last_remove"),
        F.collect_set(F.when(F.col("action") == "add", F.col("seq"))).alias("adds"))
    units = F.size(F.filter("adds", lambda s: F.col("last_remove").isNull() | (s > F.col("last_remove"))))
    lines = state.select("cart_id", "item_id", units.cast("long").alias("units"))
    schema = StructType([StructField("cart_id", StringType()), StructField("item_id", StringType()),
                         StructField("units", LongType())])
    keys = ["cart_id", "item_id"]
    _run(lines, lambda df, bid: changelog.write_batch(df, bid, table, keys, schema), f"{base}/checkpoint")
    return changelog.current(spark, table, keys, schema).where(F.col("units") > 0)

