"""Top-k per group with deterministic tie-breaking, and scores by rank among all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.session import materialize


def top_k(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... per group in ``order_by`` order and keep the first ``k`` (all if k is None).

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial group limit before the shuffle,
    so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def dedupe_top_k(scored: DataFrame, k: int, target: str = "target_id", item: str = "item_id",
                 score: str = "score", tie_cols: Sequence[Column] = ()) -> DataFrame:
    """Drop empty ids, keep each (target, item) pair's best row, then the k best items per target.

    Order is score descending, then ``tie_cols``, then item id ascending.
    """
    clean = scored.where(F.col(item).isNotNull() & (F.col(item) != ""))
    order = [F.col(score).desc(), *tie_cols, F.col(item).asc()]
    best = top_k(clean, [target, item], order, 1, "_best").drop("_best")
    return top_k(best, [target], order, k)


def rank_score(df: DataFrame, column: str, parts: int = 5) -> Column:
    """Score 1 to ``parts`` of the non-null ``column``: 1 + floor(parts * lower / all), by the rows with a lower value.

    Distinct values are counted and sorted by range over many tasks; the sums of the ranges before one give its ranks.
    What comes back is an expression with the lowest value of each score, so that no row is joined or sorted to get it.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("n").alias("size"))  # one row for each task
    ranges = ranges.select("range", F.sum("size").over(Window.orderBy("range").rowsBetween(*earlier)).alias("start"),
                           F.sum("size").over(Window.partitionBy()).alias("total"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(*earlier))
    lower = F.coalesce("start", F.lit(0)) + F.coalesce("within", F.lit(0))
    score = 1 + F.call_function("div", lower * parts, F.col("total"))
    lowest = (counts.withColumn("within", within).join(F.broadcast(ranges), "range")
              .groupBy(score.cast("int").alias("score")).agg(F.min("value").alias("value")).collect())
    return F.greatest(F.lit(1), F.lit(1), *(F.when(F.col(column) >= F.lit(r["value"]), r["score"]) for r in lowest))
