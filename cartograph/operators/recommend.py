"""Recommenders scored for a whole table of targets at once.

- ``fbt_lookup`` / ``recommend_fbt``: a target's bought-together rules, ranked.
- ``similar_items`` / ``similar_products``: category tier plus price band (two missing-value variants).
- ``upsell_by_price``: dearer items up to twice the price, scored on category, price step and popularity.
- ``upsell_by_size``: co-bought items of the same category weighted by diaper size step.
- ``recommend_all``: several methods for the same targets in one ranked table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import dedupe_top_k, quotient_half_up, round_half_up, top_k
from cartograph.operators import similarity as sim
from cartograph.session import materialize

ITEM_LEVELS = {"l3": "category_l3", "l2": "category_l2", "l1": "category_l1", "any": "any"}


def fbt_lookup(rules: DataFrame, targets: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Each target's rules as (target_id, rank, item_id, cnt, confidence, total_baskets), k per target."""
    r = rules.where(F.col("a").isNotNull())
    if targets is not None:
        r = r.join(targets.select(F.col("target_id").alias("a")), "a", "left_semi")
    out = r.select(F.col("a").alias("target_id"), F.col("b").alias("item_id"), "cnt",
                   F.col("conf").alias("confidence"), F.col("t_a").alias("total_baskets"))
    ranked = top_k(out, ["target_id"], [F.col("cnt").desc(), F.col("item_id").asc()], k)
    return ranked.select("target_id", F.col("rank").cast("int"), "item_id", "cnt", "confidence", "total_baskets")


def recommend_fbt(rules: DataFrame, products: DataFrame, targets: DataFrame, k: int = 10) -> DataFrame:
    """Storefront bought-together panel: the target's rules whose item is a known product, by confidence."""
    known = products.select(F.col("id").alias("b")).distinct()
    r = (rules.join(targets.select(F.col("target_id").alias("a")), "a", "left_semi")
         .join(known, "b", "left_semi"))
    scored = r.select(F.col("a").alias("target_id"), F.col("b").alias("item_id"), F.col("conf").alias("score"), "cnt")
    ranked = dedupe_top_k(scored, k, tie_cols=[F.col("cnt").desc()])
    return ranked.select("target_id", F.col("rank").cast("int"), "item_id", "score", "cnt")


def _band(p_diff: Column) -> Column:
    return (F.when(p_diff <= 0.2, 5).when(p_diff <= 0.5, 3).when(p_diff <= 1.0, 2).otherwise(0))


def _tier(l3: Column, l2: Column, l1: Column, t3: Column, t2: Column, t1: Column, empty_matches: bool) -> Column:
    def eq(a, b):
        same = a == b
        return same if empty_matches else same & (a != "")
    return (F.when(eq(l3, t3), 10).when(eq(l2, t2), 7).when(eq(l1, t1), 5).otherwise(0))


def _kinds(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct attributes of ``targets`` with a number ``kind``, and the target_id and kind of every target.

    Targets of one price and category have the same candidates and scores, so these are found once for each kind.
    """
    names = [c for c in targets.columns if c != "target_id"]
    kinds = materialize(targets.select(*names).distinct().withColumn("kind", F.monotonically_increasing_id()))
    same = [F.col("t." + c).eqNullSafe(F.col("k." + c)) for c in names]
    return kinds, targets.alias("t").join(kinds.alias("k"), same).select("target_id", "kind")


def _without_self(best: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` best items of every target, from the k + 1 best of its kind (``kind``, ``_best``), of which it may be one."""
    lists = members.join(best, "kind").where(F.col("item_id") != F.col("target_id"))
    return top_k(lists, ["target_id"], [F.col("_best").asc()], k)


def similar_items(items: DataFrame, targets: DataFrame | None = None, k: int = 15) -> DataFrame:
    """Most similar active items per target over canonical items (one row per id).

    tier: 10 equal L3, 7 equal L2, 5 equal L1 (each level alone; null never equal, empty equals empty);
    band on p_diff = |p − tp| / tp (null if a price is null or tp is 0). Keeps score > 0.
    """
    tgt = (items if targets is None else items.join(targets.select(F.col("target_id").alias("item_id")), "item_id",
                                                    "left_semi"))
    tgt = tgt.select(F.col("item_id").alias("target_id"), F.col("price").alias("t_price"),
                     F.col("category_l3").alias("t_category_l3"), F.col("category_l2").alias("t_category_l2"),
                     F.col("category_l1").alias("t_category_l1"))
    cands = items.where(F.col("sale_status") == 1).select("item_id", "price", "category_l1", "category_l2",
                                                          "category_l3", F.lit("").alias("any"))
    cands = materialize(cands)
    kinds, members = _kinds(tgt)
    pairs = sim.candidate_ids(kinds.withColumnRenamed("kind", "target_id"), cands, ITEM_LEVELS, sim.ITEM_RULES, k)
    rows = pairs.withColumnRenamed("target_id", "kind").join(kinds, "kind").join(cands, "item_id")
    tier = _tier(F.col("category_l3"), F.col("category_l2"), F.col("category_l1"), F.col("t_category_l3"),
                 F.col("t_category_l2"), F.col("t_category_l1"), True)
    p_diff = F.try_divide(F.abs(F.col("price") - F.col("t_price")), F.col("t_price"))
    scored = rows.withColumns({"_tier": tier, "_pdiff": p_diff}).withColumn(
        "_points", F.col("_tier") + _band(F.col("_pdiff"))).where(F.col("_points") > 0)
    best = top_k(scored, ["kind"], [F.col("_points").desc(), F.col("item_id").asc()], k + 1, "_best")
    ranked = _without_self(best, members, k)
    label = (F.when(F.col("_tier") == 10, "L3").when(F.col("_tier") == 7, "L2").when(F.col("_tier") == 5, "L1")
             .otherwise("None"))
    return ranked.select("target_id", F.col("rank").cast("int"), "item_id", label.alias("same_category"),
                         round_half_up(F.col("_points") / F.lit(15.0), 4).alias("similarity_score"),
                         F.col("t_price").alias("price_original"), F.col("price").alias("price_similar"),
                         quotient_half_up(F.abs(F.col("price") - F.col("t_price")), F.col("t_price"), 4)
                         .alias("price_diff_percent"))


def _storefront_levels(products: DataFrame) -> DataFrame:
    return products.withColumn("l1_or_category", F.when(F.col("category_l1") != "", F.col("category_l1"))
                               .otherwise(F.col("category")))


PRODUCT_LEVELS = {"l3": "category_l3", "l2": "category_l2", "l1": "l1_or_category", "any": "any"}


def similar_products(products: DataFrame, targets: DataFrame, k: int = 10) -> DataFrame:
    """Storefront similar-products panel: product rows, an empty level never matches, L1 falls back to
    the category, p_diff is 1e9 unless both prices are positive, and each item keeps its best row.

    ``products`` must hold each row's file order in ``_pos``; a target's attributes come from its first
    product row.
    """
    prod = _storefront_levels(products)
    first = (prod.join(targets.select(F.col("target_id").alias("id")), "id", "left_semi")
             .groupBy("id").agg(F.min_by(F.struct("price", "category_l3", "category_l2", "l1_or_category"),
                                         F.col("_pos")).alias("t")))
    tgt = first.select(F.col("id").alias("target_id"), F.col("t.price").alias("t_price"),
                       F.col("t.category_l3").alias("t_category_l3"), F.col("t.category_l2").alias("t_category_l2"),
                       F.col("t.l1_or_category").alias("t_l1_or_category"))
    cands = materialize(prod.where(F.col("sale_status") == 1).select(
        F.col("id").alias("item_id"), "price", "category_l3", "category_l2", "l1_or_category", F.lit("").alias("any")))
    kinds, members = _kinds(tgt)
    pairs = sim.candidate_ids(kinds.withColumnRenamed("kind", "target_id"), cands, PRODUCT_LEVELS, sim.PRODUCT_RULES, k)
    rows = pairs.withColumnRenamed("target_id", "kind").join(kinds, "kind").join(cands, "item_id")
    tier = _tier(F.col("category_l3"), F.col("category_l2"), F.col("l1_or_category"), F.col("t_category_l3"),
                 F.col("t_category_l2"), F.col("t_l1_or_category"), False)
    both = (F.col("price") > 0) & (F.col("t_price") > 0)
    p_diff = F.when(both, F.abs(F.col("price") - F.col("t_price")) / F.col("t_price")).otherwise(F.lit(1e9))
    scored = rows.withColumn("_points", tier + _band(p_diff)).where(F.col("_points") > 0) \
        .withColumn("score", F.col("_points") / F.lit(15.0))
    best = dedupe_top_k(scored, k + 1, target="kind").withColumnRenamed("rank", "_best")
    ranked = _without_self(best, members, k)
    return ranked.select("target_id", F.col("rank").cast("int"), "item_id", "score")


# Price upsell: scores mix a category term for the most specific level shared with the target, a price term that grows
# with the candidate's price, and 0.2·ln(1 + purchases).
UPSELL_BUCKETS_PER_LN = 32
UPSELL_LEVELS = {"category_l3": 1.0, "category_l2": 0.7, "category_l1": 0.5, None: 0.0}
TARGETS_PER_TASK = 1000  # kinds of targets whose candidates one task scores
TIE_GUARD = 1e-9


def _upsell_keys(prefix: str = "") -> Column:
    """The (level, name) groups of a row by category score, from its own levels; a missing level has no group."""
    keys = [F.struct(F.lit(score).alias("level"), (F.col(prefix + name) if name else F.lit("")).alias("name"))
            for name, score in UPSELL_LEVELS.items()]
    return F.explode(F.filter(F.array(*keys), lambda key: key["name"].isNotNull()))


def upsell_by_price(items: DataFrame, popularity: DataFrame, targets: DataFrame | None = None,
                    k: int = 10) -> DataFrame:
    """Dearer active items up to twice an active positive-priced target's price, ranked by
    0.5·category + 0.3·price step + 0.2·ln(1 + purchases).

    Every kind of target has one list, which is made once. Candidates are grouped by each category
    level and log-price bucket. All of a group score at least its level's category term, so a candidate that shares no
    more than that level with the target can't rank if k others of the group beat it on price and popularity. Of items of
    one price only the k most bought are kept. In a bucket wholly inside a target's range the price term differs by at
    most ``delta``, so there only items within ``delta`` of the k-th best popularity are kept.
    """
    pop = popularity.select("item_id", F.col("purchase_count").cast("long").alias("purchase_count"))
    base = items.join(pop, "item_id", "left").withColumn("purchase_count", F.coalesce("purchase_count", F.lit(0)))
    r = float(UPSELL_BUCKETS_PER_LN)
    delta = 0.3 * 2.0 * (1.0 - math.exp(-1.0 / r))
    active = materialize(base.where((F.col("sale_status") == 1) & (F.col("price") > 0)).select(
        "item_id", "price", "category_l1", "category_l2", "category_l3", "purchase_count"))
    tgt = active if targets is None else active.join(targets.select(F.col("target_id").alias("item_id")),
                                                     "item_id", "left_semi")
    kinds, members = _kinds(tgt.select(F.col("item_id").alias("target_id"), F.col("price").alias("t_price"), *[
        F.col(c).alias("t_" + c) for c in UPSELL_LEVELS if c]))

    grouped = active.select("item_id", "price", "category_l1", "category_l2", "category_l3", "purchase_count",
                            F.floor(F.log("price") * F.lit(r)).cast("long").alias("fb"), _upsell_keys().alias("key"))
    order = [F.col("purchase_count").desc(), F.col("item_id").asc()]
    edge = top_k(grouped, ["key", "price"], order, k, "_r").drop("_r")
    popularity_term = F.lit(0.2) * F.log1p(F.col("purchase_count").cast("double"))
    w = (Window.partitionBy("key", "fb").orderBy(F.col("purchase_count").desc())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    kth = F.coalesce(F.nth_value(popularity_term, k).over(w), F.lit(0.0))
    cands = materialize(edge.withColumn("inner", popularity_term >= kth - F.lit(delta + TIE_GUARD))
                        .select("key", "fb", "inner", "item_id", "price", "purchase_count", "category_l1", "category_l2", "category_l3"))

    lo = F.floor(F.log("t_price") * F.lit(r)).cast("long")
    hi = F.floor(F.log(F.col("t_price") * 2.0) * F.lit(r)).cast("long")
    probes = (kinds.select("*", lo.alias("_lo"), hi.alias("_hi"), _upsell_keys("t_").alias("key"))
              .select("*", F.explode(F.sequence("_lo", "_hi")).alias("fb")))
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, -(-kinds.count() // TARGETS_PER_TASK))
    found = probes.repartition(tasks, "key", "fb").join(cands, ["key", "fb"]).where(
        F.col("inner") | (F.col("fb") == F.col("_lo")) | (F.col("fb") == F.col("_hi")))
    rows = found.where((F.col("price") > F.col("t_price")) & (F.col("price") <= F.lit(2.0) * F.col("t_price")))
    cat = F.lit(UPSELL_LEVELS[None])
    for name in reversed([c for c in UPSELL_LEVELS if c]):
        cat = F.when(F.col(name) == F.col("t_" + name), UPSELL_LEVELS[name]).otherwise(cat)
    price_score = (F.col("price") - F.col("t_price")) / F.col("t_price")
    pop_score = F.log1p(F.col("purchase_count").cast("double"))
    # An item is found in the group of every level that it shares, and counts in that of its category score.
    scored = rows.withColumn("category_score", cat).where(F.col("category_score") == F.col("key.level")).select(
        "kind", "t_price", "item_id", "price", "category_score", price_score.alias("price_score"),
        pop_score.alias("popularity_score"), "purchase_count").withColumn(
        "upsell_score", F.lit(0.5) * F.col("category_score") + F.lit(0.3) * F.col("price_score")
        + F.lit(0.2) * F.col("popularity_score"))
    ranked = top_k(scored, ["kind"], [F.col("upsell_score").desc(), F.col("item_id").asc()], k)
    return members.join(ranked, "kind").select(
        "target_id", F.col("rank").cast("int"), "item_id", "price",
        *[round_half_up(F.col(c), 4).alias(c) for c in ("upsell_score", "category_score")],
        quotient_half_up(F.col("price") - F.col("t_price"), F.col("t_price"), 4).alias("price_score"),
        round_half_up(F.col("popularity_score"), 4).alias("popularity_score"), F.col("purchase_count").cast("long"))


def upsell_by_size(rules: DataFrame, products: DataFrame, targets: DataFrame, k: int = 10,
                   larger_only: bool = False) -> DataFrame:
    """Co-bought items of the same category weighted by diaper size step.

    ``products`` are tagged with size_rank and is_sized and carry their file order in ``_pos``: a target
    uses its first product row, a candidate its last, which must be active.
    """
    attrs = F.struct("category_l2", "category_l3", "size_rank", "is_sized", "sale_status")
    per_id = products.groupBy("id").agg(F.min_by(attrs, F.col("_pos")).alias("first"),
                                        F.max_by(attrs, F.col("_pos")).alias("last"))
    tgt = per_id.join(targets.select(F.col("target_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("a"), F.col("first.category_l2").alias("t2"), F.col("first.category_l3").alias("t3"),
        F.col("first.size_rank").alias("t_rank"), F.col("first.is_sized").alias("t_sized"))
    cand = per_id.where(F.col("last.sale_status") == 1).select(
        F.col("id").alias("b"), F.col("last.category_l2").alias("c2"), F.col("last.category_l3").alias("c3"),
        F.col("last.size_rank").alias("c_rank"), F.col("last.is_sized").alias("c_sized"))
    rows = rules.where(F.col("cnt") > 0).join(tgt, "a").join(cand, "b")
    reject = (((F.col("t3") != "") & (F.col("c3") != "") & (F.col("t3") != F.col("c3")) & (F.col("t2") != F.col("c2")))
              | ((F.col("t3") == "") & (F.col("t2") != "") & (F.col("c2") != "") & (F.col("t2") != F.col("c2"))))
    rows = rows.where(~F.coalesce(reject, F.lit(False)))
    d = (F.col("c_rank") - F.col("t_rank")).cast("int")
    unsized = ~(F.coalesce(F.col("t_sized"), F.lit(False)) & F.coalesce(F.col("c_sized"), F.lit(False))) \
        | F.col("t_rank").isNull()
    cnt = F.col("cnt").cast("double")
    score = (F.when(unsized, cnt).when(F.col("c_rank").isNull(), cnt).when(d <= 0, cnt)
             .otherwise(cnt * d / F.lit(6.0)))
    upsale = (F.when(unsized, F.lit(1.0)).when(F.col("c_rank").isNull(), F.lit(None))
              .when(d <= 0, F.lit(None)).otherwise(d / F.lit(6.0)))
    size_diff = F.when(unsized | F.col("c_rank").isNull(), F.lit(None)).otherwise(d)
    scored = rows.select(F.col("a").alias("target_id"), F.col("b").alias("item_id"), score.alias("score"),
                         upsale.cast("double").alias("upsale_score"), size_diff.cast("int").alias("size_diff"),
                         (~unsized & F.col("c_rank").isNotNull() & (d > 0)).alias("_larger"))
    if larger_only:
        scored = scored.where(F.col("_larger"))
    ranked = dedupe_top_k(scored, k)
    return ranked.select("target_id", F.col("rank").cast("int"), "item_id", "score", "upsale_score", "size_diff")


def recommend_all(parts: dict[str, DataFrame]) -> DataFrame:
    """Union of method results as (target_id, method, rank, item_id, score)."""
    out = None
    for method, df in parts.items():
        part = df.select("target_id", F.lit(method).alias("method"), F.col("rank").cast("int"), "item_id",
                         F.col("score").cast("double"))
        out = part if out is None else out.unionByName(part)
    return out
