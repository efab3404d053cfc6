"""Sales figures by store and category level, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import compose_accents

LEVELS = ("category_l1", "category_l2", "category_l3")
UNKNOWN = "unknown"


def sales_report(lines: DataFrame, canonical: DataFrame) -> DataFrame:
    """Units, revenue, baskets and customers for every store and for all (null), at four depths of the category tree.

    depth says how many category columns are filled. Spellings of a category are joined as far as capitals, spaces
    around and the encoding of accents go; missing stores and categories are 'unknown'. ``canonical`` has one row an item,
    with its price.

    Sorted by category, a basket or customer is counted at its first row in each group. So the counts add up like units
    do, and only sums by store and category are copied for the subtotals. The lines of a customer are summed by store and
    category before they meet, since one number may stand for all who have none.
    """
    names = [F.coalesce(F.nullif(F.trim(F.lower(compose_accents(c))), F.lit("")), F.lit(UNKNOWN)).alias(c) for c in LEVELS]
    items = canonical.select("item_id", "price", *names)
    store = F.coalesce(F.nullif("location", F.lit("")), F.lit(UNKNOWN)).alias("location")
    sold = (lines.select(store, "customer_id", "updated_date", "item_id").join(items, "item_id", "left")
            .fillna(UNKNOWN, list(LEVELS)).withColumns({"units": F.lit(1).cast("long"), "revenue": F.coalesce("price", F.lit(0.0))}))
    baskets, counts = _count_firsts(sold, ["customer_id", "updated_date"], "n_baskets")
    sums = baskets.groupBy("customer_id", "location", *LEVELS).agg(*(F.sum(c).alias(c) for c in ("units", "revenue", *counts)))
    sums, more = _count_firsts(sums, ["customer_id"], "n_customers")
    sums = sums.withColumns({c: F.when(F.col("customer_id").isNull(), 0).otherwise(F.col(c)) for c in more})
    sums = sums.groupBy("location", *LEVELS).agg(*(F.sum(c).alias(c) for c in ("units", "revenue", *counts, *more)))
    nothing = F.lit(None).cast("string")
    copies = [F.struct((F.col("location") if stores else nothing).alias("location"), F.lit(depth).alias("depth"),
                       *((F.col(c) if k < depth else nothing).alias(c) for k, c in enumerate(LEVELS)), "units", "revenue",
                       *(F.col(f"{what}_{stores}_{depth}").alias(what) for what in ("n_baskets", "n_customers")))
              for stores in (0, 1) for depth in range(len(LEVELS) + 1)]
    return sums.select(F.inline(F.array(*copies))).groupBy("location", "depth", *LEVELS).agg(
        *(F.sum(c).alias(c) for c in ("units", "revenue", "n_baskets", "n_customers")))


def _count_firsts(rows: DataFrame, key: list[str], name: str) -> tuple[DataFrame, list[str]]:
    """``rows`` with a column for all stores (0) and for each (1) at every depth, and the names of these columns.

    It is 1 in one row of each ``key`` and group, and 0 in the others.
    """
    names = []
    for stores in ([], ["location"]):
        order, last = [*stores, *LEVELS], F.col("_last")
        rows = rows.withColumn("_last", F.lag(F.struct(*order)).over(Window.partitionBy(*key).orderBy(*order)))
        first, flags = last.isNull(), {}
        for column in stores:
            first |= F.col(column) != last[column]
        for depth in range(len(LEVELS) + 1):
            if depth:
                first |= F.col(LEVELS[depth - 1]) != last[LEVELS[depth - 1]]
            flags[f"{name}_{len(stores)}_{depth}"] = first.cast("long")
        rows = rows.withColumns(flags).drop("_last")
        names += flags
    return rows, names
