"""How well recommendations fit what customers then view or buy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count_if(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0))


def panel_clicks(views: DataFrame, recommended: DataFrame, panels: Sequence[str]) -> DataFrame:
    """panel, offered, viewed_next, clicked, click_through: one row for each of ``panels``.

    A view is offered a panel that recommends anything for its item. It is viewed next if the customer's following view
    is of a recommended item, and clicked if that view also names the panel as its source. Views equal in view_id are one,
    anonymous ones are left out. They are counted by item, next item and next source before they meet the
    ``recommended`` items (target_id, panel, item_id), so a popular item is a few rows.
    """
    known = views.where("customer_id IS NOT NULL").dropDuplicates(["view_id"])
    onward = F.lead(F.struct("item_id", "source")).over(Window.partitionBy("customer_id").orderBy("viewed_at", "view_id"))
    steps = (known.select("item_id", onward.alias("next")).groupBy("item_id", "next").agg(F.count(F.lit(1)).alias("n")))
    lists = recommended.groupBy(F.col("target_id").alias("item_id"), "panel").agg(F.collect_set("item_id").alias("listed"))
    met = steps.join(lists, "item_id")
    follows = F.coalesce(F.array_contains("listed", F.col("next.item_id")), F.lit(False))
    clicked = follows & F.coalesce(F.col("next.source") == F.col("panel"), F.lit(False))
    counts = met.groupBy("panel").agg(F.sum("n").alias("offered"), F.sum(F.when(follows, F.col("n"))).alias("viewed_next"),
                                      F.sum(F.when(clicked, F.col("n"))).alias("clicked"))
    names = views.sparkSession.createDataFrame([(p,) for p in panels], "panel string")
    counts = names.join(counts, "panel", "left").fillna(0)
    return counts.withColumn("click_through", F.try_divide(F.col("clicked").cast("double"), F.col("offered")))


def basket_hits(test: DataFrame, recommended: DataFrame, popular: Sequence[str], methods: Sequence[str]) -> DataFrame:
    """method, cases, covered, hits, hit_rate for each of ``methods`` and for 'popular', the same list for every item.

    Every distinct item of a basket of two or more (one known customer and receipt time) in ``test`` is a case. It is
    covered if a method recommends another item for it (``recommended``: method, target_id, item_id) and a hit if such
    an item is in the basket. A case carries its basket's items, and meets all methods' lists in one join.
    """
    bought = test.where("customer_id IS NOT NULL AND updated_date IS NOT NULL AND item_id IS NOT NULL")
    baskets = bought.groupBy("customer_id", "updated_date").agg(F.collect_set("item_id").alias("basket"))
    cases = baskets.where(F.size("basket") >= 2).select("basket", F.explode("basket").alias("target_id"))
    lists = recommended.groupBy("target_id").agg(*[
        F.collect_set(F.when(F.col("method") == m, F.col("item_id"))).alias(f"_{m}") for m in methods])
    met = cases.join(lists, "target_id", "left").withColumn(
        "_popular", F.array(*[F.lit(i) for i in popular]).cast("array<string>"))
    names = [*methods, "popular"]

    def others(method: str) -> Column:
        return F.array_except(F.coalesce(f"_{method}", F.array().cast("array<string>")), F.array("target_id"))

    counts = met.agg(F.count(F.lit(1)).alias("cases"), *[c for m in names for c in (
        _count_if(F.size(others(m)) > 0).alias(f"covered_{m}"),
        _count_if(F.arrays_overlap(others(m), F.col("basket"))).alias(f"hits_{m}"))])
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), "cases", F.col(f"covered_{m}").alias("covered"),
                                        F.col(f"hits_{m}").alias("hits")) for m in names])).alias("row")
    return counts.select(rows).select("row.*").withColumn(
        "hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("cases")))
