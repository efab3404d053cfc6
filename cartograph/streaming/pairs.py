"""Item pair counts kept equal to a full recount while sales lines arrive in batches.

A basket's lines may arrive in several batches, days apart. For a basket whose item multiplicities go
from m to m' = m + δ, the pair counts change by m'_a·m'_b − m_a·m_b for a ≠ b and by the same minus δ_a
for a = b (self-pairs count m·(m − 1)). Baskets with one line contribute nothing either way, so the
two-line threshold needs no special case.

Stored state, all under one base folder:

- ``basket_items``: (basket, item_id, m) change log partitioned by the receipt day and batch id; a
  batch reads only the days it touches (partition pruning) and earlier batch ids.
- ``pairs``: changes of pair counts by batch id, which add up to the table. A batch writes only the pairs that it
  changes, each in one direction, and never reads the table; a replayed batch writes the same changes in place of its
  earlier ones. Readers get both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartograph.operators.baskets import (BASKET, BASKET_COLUMNS, SLICE_ITEMS, basket_key, basket_lists, both_directions,
                                          entry_pairs, item_counts)
from cartograph.streaming import changelog
from cartograph.streaming.jobs import LINE_SCHEMA, _run, file_stream

PAIR_SCHEMA = StructType([StructField("a", StringType()), StructField("b", StringType()),
                          StructField("cnt", LongType())])
PAIR_KEYS = ("a", "b")


def stored_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The pair table after all batches written so far."""
    counts = changelog.current(spark, f"{base}/pairs", PAIR_KEYS, PAIR_SCHEMA, additive=True)
    return both_directions(counts.where(F.col("cnt") > 0))


def pair_changes(items: DataFrame) -> DataFrame:
    """What a batch adds to the pair counts, from every item (m lines before, dm new ones) of the baskets it touches.

    Items with new lines come first in a basket's list and are paired with all after them, so items without are not
    paired with each other. A pair is one row, the smaller id (or null) as ``a``.
    """
    lists = basket_lists(items, F.struct((F.col("dm") == 0).alias("old"), "item_id", "m", "dm"),
                         F.count_if(F.col("dm") > 0).alias("changed"))
    x, y = F.col("x.item_id"), F.col("y.item_id")
    turned = y.isNull() | (x > y)
    now = (F.col("x.m") + F.col("x.dm")) * (F.col("y.m") + F.col("y.dm"))
    gain = now - F.col("x.m") * F.col("y.m") - F.when(x.eqNullSafe(y), F.col("x.dm")).otherwise(0)
    pairs = entry_pairs(lists, BASKET, SLICE_ITEMS, "changed").select(
        F.when(turned, y).otherwise(x).alias("a"), F.when(turned, x).otherwise(y).alias("b"), gain.alias("cnt"))
    return pairs.groupBy("a", "b").agg(F.sum("cnt").alias("cnt")).where(F.col("cnt") != 0)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str,
                compact_every: int = changelog.COMPACT_EVERY) -> None:
    """Fold one batch of sales lines into the stored basket items and pair table."""
    day = F.coalesce(F.date_format("updated_date", "yyyy-MM-dd"), F.lit("none"))
    # The batch's counts and merged multiplicities are each read by several steps below; they are kept
    # for the duration of this batch only (recomputed from the batch's files if an executor is lost).
    new = item_counts(batch).withColumnRenamed("m", "dm").persist()
    none = F.lit(0).cast("long")
    store = changelog.read_or_none(spark, f"{base}/basket_items")
    if store is None:
        merged = new.withColumn("m", none)
    else:
        days = [r["day"] for r in new.select(day.alias("day")).distinct().collect()]
        # Days are read as dates while no line without one came.
        known = (store.where(F.col("day").cast("string").isin(days) & (F.col("batch_id") < batch_id))
                 .join(new.select(basket_key()).distinct(), BASKET, "left_semi"))
        items = new.select(*BASKET_COLUMNS, "item_id", none.alias("m"), F.lit(-1).cast("long").alias("batch_id"), "dm")
        items = items.unionByName(known.select(f"{BASKET}.*", "item_id", "m", "batch_id", none.alias("dm")))
        merged = items.repartition(*BASKET_COLUMNS).groupBy(*BASKET_COLUMNS, "item_id").agg(
            F.max_by("m", "batch_id").alias("m"), F.sum("dm").alias("dm")).persist()
    (merged.where(F.col("dm") > 0)
     .select(basket_key(), "item_id", (F.col("m") + F.col("dm")).alias("m"), day.alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
     .hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(f"{base}/basket_items"))
    changelog.write_batch(pair_changes(merged), batch_id, f"{base}/pairs", PAIR_KEYS, PAIR_SCHEMA, compact_every,
                          additive=True)
    merged.unpersist()
    new.unpersist()


def incremental_pair_counts(spark: SparkSession, lines_folder: str, base: str,
                            pattern: str = "basket_lines*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Merge every arriving batch of line files into the stored pair table; return the current table."""
    stream = file_stream(spark, lines_folder, pattern, LINE_SCHEMA, files_per_batch)
    _run(stream, lambda df, bid: merge_batch(spark, df, bid, base), f"{base}/checkpoint", output_mode="append")
    return stored_pairs(spark, base)
