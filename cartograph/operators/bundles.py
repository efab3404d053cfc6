"""Item sets of three and more that customers often buy in one basket."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.operators.baskets import SLICE_ITEMS, entry_pairs
from cartograph.session import materialize

MIN_BASKETS = 10
BASKETS_PER_HOLDER = 100_000  # a set must be held by at least one in so many baskets


def linked_items(baskets: DataFrame, least: int, partners: int) -> DataFrame:
    """basket and item_id: the items of each basket that make a pair with ``partners`` others of it that ``least`` baskets hold."""
    lists = baskets.groupBy("basket").agg(F.sort_array(F.collect_list(F.struct("item_id", "basket"))).alias("items"))
    pairs = entry_pairs(lists.where(F.size("items") > partners), "basket", SLICE_ITEMS).where("x.item_id < y.item_id").select(
        F.col("x.basket").alias("basket"), F.col("x.item_id").alias("a"), F.col("y.item_id").alias("b"))
    common = materialize(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("a", "b"))
    ends = pairs.join(common, ["a", "b"]).select("basket", F.explode(F.array("a", "b")).alias("item_id"))
    linked = ends.groupBy("basket", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return linked.where(F.col("n") >= partners).select("basket", "item_id")


def frequent_bundles(tx: DataFrame, items: DataFrame, min_items: int = 3, min_baskets: int = MIN_BASKETS,
                     per_holder: int = BASKETS_PER_HOLDER) -> DataFrame:
    """items (sorted), n_items, n_baskets for every set of at least ``min_items`` of ``items`` that enough baskets hold.

    A basket is the set of item ids with one non-null customer and receipt time. Items that too few baskets hold are
    dropped first, then items from baskets where they have too few partners in common pairs, and with them all baskets
    left with fewer than ``min_items``, since no set can need them. FP-growth then grows sets item by item, each item's baskets apart from the others', and never tries a set with a rare subset.
    """
    held = tx.where("customer_id IS NOT NULL AND updated_date IS NOT NULL AND item_id IS NOT NULL").select(
        F.struct("customer_id", "updated_date").alias("basket"), F.col("item_id").cast("string").alias("item_id")).distinct()
    held = materialize(held)
    n_baskets = held.select("basket").distinct().count()
    least = max(min_baskets, -(-n_baskets // per_holder))
    common = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    common = common.join(items.select("item_id").distinct(), "item_id", "left_semi").select("item_id")
    useful = held.join(common, "item_id", "left_semi")
    if min_items > 1:
        useful = linked_items(useful, least, min_items - 1)
    baskets = useful.groupBy("basket").agg(F.collect_list("item_id").alias("items"))
    baskets = materialize(baskets.where(F.size("items") >= min_items).select("items"))
    n = baskets.count()
    if n < least:
        return baskets.select("items", F.lit(0).alias("n_items"), F.lit(0).cast("bigint").alias("n_baskets")).limit(0)
    # The model rounds share x rows up to whole baskets; half a basket less keeps that at ``least``.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(baskets).freqItemsets
    return found.where(F.size("items") >= min_items).select(
        F.array_sort("items").alias("items"), F.size("items").alias("n_items"), F.col("freq").alias("n_baskets"))
