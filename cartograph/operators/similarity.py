"""Exact top-k similar items for every target without pairing whole categories.

Score = (tier + band) / 15 where tier rewards the most specific shared category level (10, 7, 5, 0)
and band rewards price closeness (5, 3, 2, 0 by |p − tp| / tp against 0.2, 0.5, 1.0). Ties go to the
smaller item id, so inside one (tier, band) cell only the k + 1 smallest ids can ever be ranked.

Retrieval works on cells. For a level L (L3, L2, L1 or any), C(L, band) is the set of candidates that
share the target's L value and fall in the band's price range; every member scores at least as much as
the (L, band) cell. So the k + 1 smallest ids of each C(L, band) contain every ranked candidate. Price
ranges are intervals of log-price buckets (``BUCKETS_PER_LN`` per unit of ln price). Candidates are
indexed per (level key, dyadic block of buckets) keeping the k + 1 smallest ids, and an interval is
covered by O(log) blocks. Buckets holding a band edge are read whole (one row per distinct price, up to
k + 1 ids), so the exact band is always computed from the prices. Cells that cannot reach the target's
k-th best score (known from group sizes: k + 1 items sharing L3 guarantee 10 points) are skipped.

The candidate ids found are joined back to their rows for exact scoring and ranking. Work per target is
bounded by levels × blocks × (k + 1), whatever the size of its category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import top_k

BUCKETS_PER_LN = 32
LEVELS = 12  # dyadic block sizes 1 .. 2^12 buckets
N_BUCKETS = 1 << LEVELS
OFFSET = N_BUCKETS // 2
EDGE_MARGIN = 1e-9
TARGETS_PER_TASK = 1000  # targets make far more candidates than they are rows, so Spark would give them too few tasks
TIER_POINTS = {"l3": 10, "l2": 7, "l1": 5, "any": 0}
# Band edges as multiples of the target price, and the band left and right of each edge.
EDGES = (0.5, 0.8, 1.2, 1.5, 2.0)
EDGE_BANDS = ((2, 3), (3, 5), (5, 3), (3, 2), (2, 0))
INTERVAL_BANDS = (2, 3, 5, 3, 2, 0)


@dataclass(frozen=True)
class Rules:
    """Missing-value rules of one similarity variant.

    zero_band: band of a zero-priced candidate when the target price is positive.
    nonpositive_target_all_zero: a target price ≤ 0 gives every candidate band 0 (else only 0 does, and
    a negative target price puts every priced candidate in band 5).
    empty_matches: whether an empty category text equals another empty one (null never does).
    """

    zero_band: int
    nonpositive_target_all_zero: bool
    empty_matches: bool


ITEM_RULES = Rules(zero_band=2, nonpositive_target_all_zero=False, empty_matches=True)
PRODUCT_RULES = Rules(zero_band=0, nonpositive_target_all_zero=True, empty_matches=False)


def bucket(price: Column) -> Column:
    """Log-price bucket 0 .. N_BUCKETS − 1 of a positive price (monotone in the price)."""
    raw = F.floor(F.log(price) * F.lit(float(BUCKETS_PER_LN))) + F.lit(OFFSET)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(N_BUCKETS - 1)).cast("int")


def price_class(price: Column) -> Column:
    """Price class of a candidate: 'pos', 'zero', 'neg' or 'null'."""
    return (F.when(price.isNull(), "null").when(price > 0, "pos").when(price == 0, "zero").otherwise("neg"))


def _level_key(level: str, value: Column) -> Column:
    return F.concat(F.lit(level + ":"), value)


def _keys(levels: dict[str, str], rules: Rules, prefix: str = "") -> Column:
    """Array of level keys of a row (null entries for missing values), one per level."""
    out = []
    for name, col in levels.items():
        if name == "any":
            out.append(_level_key(name, F.lit("")))
            continue
        value = F.col(prefix + col)
        present = value.isNotNull() if rules.empty_matches else value.isNotNull() & (value != "")
        out.append(F.when(present, _level_key(name, value)))
    return F.array(*out)


def _dyadic_blocks(intervals: DataFrame) -> DataFrame:
    """Dyadic blocks (j, blk) exactly covering each row's bucket interval [a, b] (none if a > b).

    At level j the blocks inside [a, b] run from ceil(a / 2^j) to floor((b + 1) / 2^j) − 1; a block is
    kept when its parent block is not inside, which leaves at most two per level.
    """
    levels = intervals.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    size, parent = F.expr("shiftleft(1, j)"), F.expr("shiftleft(1, j + 1)")
    a, b1 = F.col("a"), F.col("b") + 1
    ranged = levels.withColumns({
        "_k1": F.floor((a + size - 1) / size), "_k2": F.floor(b1 / size) - 1,
        "_p1": F.floor((a + parent - 1) / parent), "_p2": F.floor(b1 / parent) - 1,
    })
    picked = ranged.withColumn("blk", F.explode(F.array_distinct(F.array("_k1", "_k2"))))
    up = F.floor(F.col("blk") / 2)
    keep = ((F.col("blk") >= F.col("_k1")) & (F.col("blk") <= F.col("_k2"))
            & ~((up >= F.col("_p1")) & (up <= F.col("_p2"))))
    return picked.where(keep).withColumn("blk", F.col("blk").cast("int")).drop("_k1", "_k2", "_p1", "_p2", "a", "b")


def build_index(cands: DataFrame, levels: dict[str, str], rules: Rules, k: int) -> dict[str, DataFrame]:
    """Candidate index tables.

    ``cands`` has item_id, price and one key column per level (null or '' = no key). Returns the block
    table (lk, j, blk, item_id), the edge-bucket table (lk, fb, item_id) and the class table
    (lk, cls, item_id), each keeping at most k + 1 ids per group.
    """
    keep = k + 1
    rows = cands.select("item_id", "price", price_class(F.col("price")).alias("cls"),
                        F.when(F.col("price") > 0, bucket(F.col("price"))).alias("fb"),
                        F.explode(_keys(levels, rules)).alias("lk")).where(F.col("lk").isNotNull())
    rows = rows.distinct()
    pos = rows.where(F.col("cls") == "pos")
    blocks = pos.select("lk", "item_id", F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.shiftright("fb", j).cast("int").alias("blk")) for j in range(LEVELS + 1)
    ])).alias("b")).select("lk", "b.j", "b.blk", "item_id").distinct()
    blocks = top_k(blocks, ["lk", "j", "blk"], [F.col("item_id").asc()], keep, "_r").drop("_r")
    edge = top_k(pos, ["lk", "price"], [F.col("item_id").asc()], keep, "_r").select("lk", "fb", "item_id")
    classes = rows.select("lk", "item_id", F.explode(F.array(
        F.col("cls"), F.lit("all"), F.when(F.col("cls") != "null", F.lit("priced")))).alias("cls")) \
        .where(F.col("cls").isNotNull()).distinct()
    classes = top_k(classes, ["lk", "cls"], [F.col("item_id").asc()], keep, "_r").drop("_r")
    return {"blocks": blocks, "edge": edge, "classes": classes}


def _probes(targets: DataFrame, levels: dict[str, str], rules: Rules, k: int,
            counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per target and level: the blocks, edge buckets and classes whose cells can reach the top k."""
    tp = F.col("t_price")
    keys = _keys(levels, rules, "t_")
    tiers = F.array(*[F.lit(TIER_POINTS[name]) for name in levels])
    lvl_rows = targets.select("target_id", "t_price", F.explode(F.arrays_zip(
        keys.alias("lk"), tiers.alias("tier"))).alias("lv")).select("target_id", "t_price", "lv.lk", "lv.tier") \
        .where(F.col("lk").isNotNull())
    # Lowest score the k-th ranked item can have: the tier of the most specific level whose group
    # holds more than k candidates (the target itself may be one of them).
    per_target = Window.partitionBy("target_id")
    rows = (lvl_rows.join(counts, "lk", "left")
            .withColumn("s_min", F.coalesce(F.max(F.when(F.col("n") > k, F.col("tier"))).over(per_target), F.lit(0))))
    tier, s_min = F.col("tier"), F.col("s_min")

    def need(band: int | Column) -> Column:
        return (tier + band >= s_min) & (tier + band > 0)

    positive = F.coalesce(tp > 0, F.lit(False))
    edges = F.array(*[F.struct(bucket(tp * F.lit(e * (1 - EDGE_MARGIN))).alias("lo"),
                               bucket(tp * F.lit(e * (1 + EDGE_MARGIN))).alias("hi"),
                               F.lit(bl).alias("bl"), F.lit(br).alias("br"))
                      for e, (bl, br) in zip(EDGES, EDGE_BANDS)])
    base = rows.select("target_id", "lk", "tier", "s_min", "t_price", positive.alias("_positive"))
    pos_rows = base.where(F.col("_positive")).withColumn("_edges", edges)
    edge_rows = pos_rows.select("target_id", "lk", "tier", "s_min", F.explode("_edges").alias("e")) \
        .where(need(F.col("e.bl")) | need(F.col("e.br"))) \
        .select("target_id", "lk", F.explode(F.sequence("e.lo", "e.hi")).alias("fb"))
    e = [F.col("_edges")[i] for i in range(len(EDGES))]
    starts = [F.lit(0)] + [x["hi"] + 1 for x in e]
    ends = [x["lo"] - 1 for x in e] + [F.lit(N_BUCKETS - 1)]
    intervals = pos_rows.select("target_id", "lk", "tier", "s_min", F.explode(F.array(*[
        F.struct(a.alias("a"), b.alias("b"), F.lit(band).alias("band"))
        for a, b, band in zip(starts, ends, INTERVAL_BANDS)])).alias("iv")) \
        .where(need(F.col("iv.band")) & (F.col("iv.a") <= F.col("iv.b"))) \
        .select("target_id", "lk", "iv.a", "iv.b")
    block_rows = _dyadic_blocks(intervals)
    positive = F.col("_positive")
    cls = [F.when(positive & need(rules.zero_band), F.lit("zero")),
           F.when(positive & need(0), F.lit("neg")),
           F.when(positive & need(0), F.lit("null"))]
    if rules.nonpositive_target_all_zero:
        cls.append(F.when(~positive & need(0), F.lit("all")))
    else:
        cls.append(F.when((tp.isNull() | (tp == 0)) & need(0), F.lit("all")))
        cls.append(F.when((tp < 0) & need(5), F.lit("priced")))
        cls.append(F.when((tp < 0) & need(0), F.lit("null")))
    class_rows = base.select("target_id", "lk", F.explode(F.array_distinct(F.filter(
        F.array(*cls), lambda c: c.isNotNull()))).alias("cls"))
    return block_rows, edge_rows, class_rows


def candidate_ids(targets: DataFrame, cands: DataFrame, levels: dict[str, str], rules: Rules, k: int) -> DataFrame:
    """(target_id, item_id) pairs containing every candidate that can rank in a target's top k.

    ``targets``: target_id, t_price and t_<col> for each level column. ``cands``: item_id, price and the
    level columns (several rows per id allowed).
    """
    index = build_index(cands, levels, rules, k)
    keyed = cands.select("item_id", F.explode(_keys(levels, rules)).alias("lk")).where(F.col("lk").isNotNull())
    counts = keyed.groupBy("lk").agg(F.countDistinct("item_id").alias("n"))
    block_rows, edge_rows, class_rows = _probes(targets, levels, rules, k, counts)
    tasks = max(targets.sparkSession.sparkContext.defaultParallelism, -(-targets.count() // TARGETS_PER_TASK))
    by_block = block_rows.repartition(tasks, "lk", "j", "blk").join(index["blocks"], ["lk", "j", "blk"])
    by_edge = edge_rows.repartition(tasks, "lk", "fb").distinct().join(index["edge"], ["lk", "fb"])
    by_class = class_rows.repartition(tasks, "lk", "cls").join(index["classes"], ["lk", "cls"])
    found = (by_block.select("target_id", "item_id").unionByName(by_edge.select("target_id", "item_id"))
             .unionByName(by_class.select("target_id", "item_id")))
    return found.distinct()
