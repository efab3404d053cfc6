"""Baskets, item support, item pair counts, bought-together rules and popularity.

A basket is the set of sales lines sharing (customer_id, updated_date), a null equal to a null. The
basket key is carried as one struct column ``basket``: struct equality treats null fields as equal,
so grouping and joining on it are null-safe without rewriting the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import ratio_half_up, top_k
from cartograph.session import materialize, more_shuffle_tasks, shuffle_tasks

BASKET = "basket"
BASKET_COLUMNS = ("updated_date", "customer_id")

SLICE_ITEMS = 1000  # items of a basket that one task pairs with as many others


def basket_key(customer_id: str = "customer_id", updated_date: str = "updated_date") -> F.Column:
    """The (customer_id as text, updated_date) basket key as one struct column."""
    return F.struct(F.col(customer_id).cast("string").alias("customer_id"),
                    F.col(updated_date).alias("updated_date")).alias(BASKET)


def sales_lines(tx: DataFrame) -> DataFrame:
    """Sales lines as (basket, item_id text)."""
    return tx.select(basket_key(), F.col("item_id").cast("string").alias("item_id"))


def build_baskets(tx: DataFrame) -> DataFrame:
    """One row per basket of two or more lines: customer_id, updated_date, n_lines and the sorted
    item list (one entry per line, nulls first).

    Items are wrapped in a struct because ``collect_list`` skips nulls.
    """
    grouped = basket_lists(lines_by_basket(tx, shuffle_tasks(tx)), F.struct("item_id"), F.count(F.lit(1)).alias("n_lines"))
    return grouped.where("n_lines >= 2").select("customer_id", "updated_date", "n_lines", F.col("items.item_id").alias("items"))


def basket_items(tx: DataFrame, distinct_items: bool = False) -> DataFrame:
    """Long form of the baskets of 2+ lines: (basket, item_id, m, n_lines, n_items).

    m is the item's lines in the basket (1 with ``distinct_items``), n_lines the basket's lines and
    n_items its distinct items. Lines are first counted per (basket, item) with map-side partial
    aggregation, so even a basket holding a large share of all lines (a guest customer, a missing
    timestamp) reaches the per-basket window as one row per distinct item, never as raw lines in one
    task, and never as one array.
    """
    counted = sales_lines(tx).groupBy(BASKET, "item_id").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy(BASKET)
    sized = counted.withColumns({
        "n_lines": F.sum("lines").over(w),
        "n_items": F.count(F.lit(1)).over(w),
    }).where(F.col("n_lines") >= 2)
    m = F.lit(1).cast("long") if distinct_items else F.col("lines")
    return sized.select(BASKET, "item_id", m.alias("m"), "n_lines", "n_items")


def lines_by_basket(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """updated_date, customer_id (as text) and item_id of all lines, those of a basket in one task.

    What is grouped by basket next needs no further shuffle. Few lines share basket and item, so counting them before the
    shuffle would fill the memory of a task with its whole input and hardly save a row. The time comes first in the key,
    since it tells baskets apart at once when they are sorted. Without ``tasks`` Spark chooses how many share the lines.
    """
    lines = tx.select("updated_date", F.col("customer_id").cast("string").alias("customer_id"), F.col("item_id").cast("string").alias("item_id"))
    return lines.repartition(tasks, *BASKET_COLUMNS) if tasks else lines.repartition(*BASKET_COLUMNS)


def item_counts(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """updated_date, customer_id (as text), item_id and m: the lines of each item in each basket."""
    return lines_by_basket(tx, tasks).groupBy(*BASKET_COLUMNS, "item_id").agg(F.count(F.lit(1)).alias("m"))


def basket_lists(counts: DataFrame, entry: F.Column, *sums: F.Column) -> DataFrame:
    """The basket key, the sorted ``items`` (an ``entry`` for each row of the basket) and ``sums``."""
    lists = counts.groupBy(*BASKET_COLUMNS).agg(F.sort_array(F.collect_list(entry)).alias("items"), *sums)
    return lists.withColumn(BASKET, basket_key())


def item_support(items_long: DataFrame) -> DataFrame:
    """t_a: the lines of each item inside baskets of two or more lines (null item included)."""
    return items_long.groupBy("item_id").agg(F.sum("m").cast("long").alias("t_a"))


def entry_pairs(lists: DataFrame, key: str, slice_items: int, leading: str | None = None) -> DataFrame:
    """x and y: every two entries of each sorted list ``items``, x not after y, and every entry with itself.

    With ``leading``, a column, only that many first entries of a list are taken as x. A list is cut into slices of
    ``slice_items``, and every two slices are paired in a row of their own, so many tasks share the pairs of one huge list.
    Pairs take far more room than lists, so the slices are dealt to a fixed number of tasks and not to as few as their
    own size asks for. A slice paired with itself is sent once.
    """
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(leading).cast("int") if leading else F.size("items")

    def starts(first: F.Column, last: F.Column) -> F.Column:
        return F.explode(F.sequence(first, last, F.lit(slice_items)))

    slices = (lists.where(n > 0).select(key, "items", n.alias("n"), starts(F.lit(1), n).alias("i"))
              .select("*", starts(F.col("i"), F.size("items")).alias("j"))
              .select(key, "i", "j", F.least(F.col("n") - F.col("i") + 1, F.lit(slice_items)).alias("n"),
                      F.slice("items", F.col("i"), slice_items).alias("left"),
                      F.when(F.col("i") != F.col("j"), F.slice("items", F.col("j"), slice_items)).alias("right"))
              .repartition(tasks, key, "i", "j"))
    later = F.coalesce("right", F.slice("left", F.col("at") + 1, slice_items))
    return (slices.select("left", "right", F.posexplode(F.slice("left", F.lit(1), F.col("n"))).alias("at", "x"))
            .select("x", F.explode(later).alias("y")))


def both_directions(pairs: DataFrame) -> DataFrame:
    """a, b and cnt of pairs that are listed in one direction, in both; an item with itself stays one row."""
    one = F.struct("a", "b", "cnt")
    both = F.array(one, F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "cnt"))
    return pairs.select(F.inline(F.when(F.col("a").eqNullSafe(F.col("b")), F.array(one)).otherwise(both)))


def _counted_pairs(lists: DataFrame) -> DataFrame:
    """a, b, cnt in one direction, and lines: for an item with itself its lines in all baskets, else null.

    ``lists`` has the sorted (item_id, m) entries of each basket.
    """
    same = F.col("x.item_id").eqNullSafe(F.col("y.item_id"))
    return (entry_pairs(lists, BASKET, SLICE_ITEMS)
            .select(F.col("x.item_id").alias("a"), F.col("y.item_id").alias("b"),
                    (F.col("x.m") * (F.col("y.m") - F.when(same, 1).otherwise(0))).alias("cnt"), F.when(same, F.col("x.m")).alias("m"))
            .groupBy("a", "b").agg(F.sum("cnt").cast("long").alias("cnt"), F.sum("m").cast("long").alias("lines")))


def item_pairs(items_long: DataFrame, min_cnt: int = 1) -> DataFrame:
    """Directed co-occurrence counts cnt(a, b) = Σ m(a)·m(b), and Σ m(a)·(m(a) − 1) for a = b, of at least ``min_cnt``.

    Both directions have the same count, so each pair is counted once, with map-side partial aggregation, and turned
    round at the end.
    """
    lists = items_long.groupBy(BASKET).agg(F.sort_array(F.collect_list(F.struct("item_id", "m"))).alias("items"))
    return both_directions(_counted_pairs(lists).where(F.col("cnt") >= min_cnt))


def active_items(canonical: DataFrame) -> DataFrame:
    """Ids whose first catalog row is on sale."""
    return canonical.where(F.col("sale_status") == 1).select("item_id")


def fbt_rules(tx: DataFrame, canonical: DataFrame, min_cnt: int = 10, k: int = 10,
              distinct_items: bool = False) -> DataFrame:
    """Bought-together rules a → b: cnt ≥ min_cnt, b active, the k highest counts per a (ties by b).

    conf = cnt / t_a rounded half up to 4 places; it can exceed 1 because lines, not baskets, are
    counted. ``a`` need not be active or known. With ``distinct_items`` each item counts once per basket
    and there are no self-pairs.
    """
    m = F.lit(1).cast("long") if distinct_items else F.col("m")
    tasks = shuffle_tasks(tx)
    lists = basket_lists(item_counts(tx, tasks), F.struct("item_id", m.alias("m")), F.sum("m").alias("n_lines")).where("n_lines >= 2")
    # Few pairs are frequent enough, so they are stored with the items' own lines, which one pass over the baskets counts too.
    min_cnt = max(min_cnt, 1)
    with more_shuffle_tasks(tx.sparkSession, tasks):
        counted = materialize(_counted_pairs(lists).where((F.col("cnt") >= min_cnt) | F.col("lines").isNotNull()))
    support = counted.where("lines IS NOT NULL").select(F.col("a").alias("_a"), F.col("lines").alias("t_a"))
    pairs = both_directions(counted.where(F.col("cnt") >= min_cnt))
    active = active_items(canonical).withColumnRenamed("item_id", "b")
    candidates = pairs.join(active, "b", "left_semi")
    ranked = top_k(candidates, ["a"], [F.col("cnt").desc(), F.col("b").asc()], k, "_rank")
    rules = ranked.join(support, F.col("a").eqNullSafe(F.col("_a"))).drop("_a")
    return rules.select(
        "a", "b", "cnt",
        ratio_half_up(F.col("cnt"), F.col("t_a"), 4).alias("conf"),
        "t_a",
        F.lit(1).cast("int").alias("sale_status"),
    )


def popularity(tx: DataFrame) -> DataFrame:
    """Units sold per item over every line (null item one row), most bought first, then by id."""
    counts = tx.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(
        F.count(F.lit(1)).alias("purchase_count"))
    return counts.orderBy(F.col("purchase_count").desc(), F.col("item_id").asc())


def popularity_from_rules(rules: DataFrame) -> DataFrame:
    """Fallback popularity from rules: the largest positive t_a per non-null source item."""
    return (rules.where(F.col("a").isNotNull()).groupBy(F.col("a").alias("item_id"))
            .agg(F.max("t_a").cast("long").alias("purchase_count"))
            .where(F.col("purchase_count") > 0))


def approx_top_sellers(tx: DataFrame, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate k best-selling items and unit counts in one aggregation pass (null ids excluded).

    Uses Spark's frequent-items sketch: each task builds a sketch of at most ``max_items_tracked``
    counters and sketches are merged, so memory stays bounded however many distinct items there are.
    Counts are within about 3.5·n / max_items_tracked of the truth (exact while the distinct items fit).
    """
    top = tx.where(F.col("item_id").isNotNull()).select(F.expr(f"approx_top_k(item_id, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").cast("string").alias("item_id"), F.col("t.count").cast("long").alias("purchase_count")))
