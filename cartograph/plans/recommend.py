"""Recommendation jobs: per-method tables for all targets and the combined panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartograph.operators import baskets as bk
from cartograph.operators import catalog as cat
from cartograph.operators import recommend as rc
from cartograph.plans import inputs
from cartograph.plans import storefront as sf
from cartograph.session import work_dir
from cartograph.sources import read_records, write_records
from cartograph.sources.tables import ORDER_COLS


def _canonical(spark: SparkSession, folder: str) -> DataFrame:
    return cat.canonical_items(inputs.catalog(spark, folder))


def ordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows with their file position ``_pos`` and size tags."""
    items = inputs.catalog(spark, folder).withColumn("_pos", F.struct(*[F.col(c) for c in ORDER_COLS]))
    return cat.tag_sizes(cat.build_products(items, passthrough=["_pos"]))


def viewed_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null item ids viewed in the storefront."""
    views = inputs.product_views(spark, folder)
    return views.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("target_id")).distinct()


def catalog_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct item ids of the catalog export, as targets."""
    return inputs.read_input(spark, folder, "catalog_items").select(F.col("item_id").alias("target_id")).distinct()


def fbt_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every source item's bought-together rules, ranked."""
    return rc.fbt_lookup(sf.rules(spark, folder))


def recommend_fbt(spark: SparkSession, folder: str) -> DataFrame:
    """Bought-together panel for every viewed item."""
    return rc.recommend_fbt(sf.rules(spark, folder), sf.products(spark, folder), viewed_targets(spark, folder))


def similar_items(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Most similar active items for every catalog item."""
    return rc.similar_items(_canonical(spark, folder), None, k)


def similar_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Similar-products panel for every viewed item."""
    return rc.similar_products(ordered_products(spark, folder), viewed_targets(spark, folder), k)


def upsell_by_price(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Dearer items up to twice the price for every active priced item."""
    pop = bk.popularity(inputs.current_lines(spark, folder))
    return rc.upsell_by_price(_canonical(spark, folder), pop, None, k)


def upsell_by_size(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Size-upsell panel for every viewed item."""
    return rc.upsell_by_size(sf.rules(spark, folder), ordered_products(spark, folder), viewed_targets(spark, folder), k)


def upsell_by_size_larger_only(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Size-upsell panel keeping only strictly larger sizes."""
    return rc.upsell_by_size(sf.rules(spark, folder), ordered_products(spark, folder), viewed_targets(spark, folder),
                             k, larger_only=True)


METHODS = ("fbt", "similar", "upsell")


def _only(spark: SparkSession, targets: DataFrame, item_ids) -> DataFrame:
    """Restrict a target table to the given ids (all targets when ``item_ids`` is None)."""
    if item_ids is None:
        return targets
    wanted = spark.createDataFrame([(str(i),) for i in item_ids], "target_id string")
    return targets.join(wanted, "target_id", "left_semi")


def method_lists(canonical: DataFrame, targets: DataFrame, lines: DataFrame, methods=METHODS) -> DataFrame:
    """The chosen ``methods``' ranked lists for ``targets``, built from the catalog and the sales ``lines``."""
    parts = {}
    if "fbt" in methods:
        parts["fbt"] = rc.fbt_lookup(bk.fbt_rules(lines, canonical), targets).withColumnRenamed("confidence", "score")
    if "similar" in methods:
        parts["similar"] = rc.similar_items(canonical, targets, 15).withColumnRenamed("similarity_score", "score")
    if "upsell" in methods:
        parts["upsell"] = rc.upsell_by_price(canonical, bk.popularity(lines), targets, 10).withColumnRenamed(
            "upsell_score", "score")
    return rc.recommend_all(parts)


def recommendations_cli_job(spark: SparkSession, folder: str, methods=METHODS, item_ids=None) -> DataFrame:
    """For every catalog item (or only ``item_ids``): bought-together, similar-item and price-upsell
    lists in one table.

    ``methods`` picks which lists to build; only the chosen ones are computed.
    """
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown methods {sorted(unknown)}; choose from {METHODS}")
    targets = _only(spark, catalog_targets(spark, folder), item_ids)
    return method_lists(_canonical(spark, folder), targets, inputs.current_lines(spark, folder), methods)


def storefront_recommendations_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                                   item_ids=None) -> DataFrame:
    """The product page's three panels for every viewed item (or only ``item_ids``), computed from the
    JSON artifacts.

    Products and rules are written as JSON records first (as the nightly job publishes them), then read
    back the way the storefront loads them: products required, rules and popularity optional.
    """
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, "storefront")
    items = inputs.catalog(spark, folder).withColumn("_pos", F.struct(*[F.col(c) for c in ORDER_COLS]))
    write_records(cat.build_products(items, passthrough=["_pos"]).withColumn("_pos", F.to_json("_pos")),
                  f"{base}/products")
    write_records(sf.rules(spark, folder), f"{base}/rules")
    schema = StructType([*sf.PRODUCT_SCHEMA.fields, StructField("_pos", StringType())])
    products = read_records(spark, f"{base}/products", schema)
    rules = read_records(spark, f"{base}/rules", sf.RULE_SCHEMA, optional=True)
    read_records(spark, f"{base}/popularity", sf.POPULARITY_SCHEMA, optional=True)
    pos = F.from_json("_pos", "struct<_src_file string, _src_row long>")
    products = cat.tag_sizes(products.withColumn("_pos", pos))
    targets = _only(spark, viewed_targets(spark, folder), item_ids)
    return rc.recommend_all({
        "fbt": rc.recommend_fbt(rules, products, targets),
        "similar": rc.similar_products(products, targets),
        "upsell": rc.upsell_by_size(rules, products, targets),
    }).withColumnRenamed("method", "panel")


# Reference SQL (DuckDB dialect). The similarity and upsell statements score every target against every
# candidate, the brute-force definition the pruned Spark plans must reproduce.

_CANON = "canon AS (" + sf.CANONICAL_ITEMS_SQL + ")"

SIMILAR_ITEMS_SQL = "WITH " + _CANON + """,
pairs AS (
  SELECT t.item_id AS target_id, c.item_id, t.price AS tp, c.price AS p,
         CASE WHEN c.category_l3 = t.category_l3 THEN 10 WHEN c.category_l2 = t.category_l2 THEN 7
              WHEN c.category_l1 = t.category_l1 THEN 5 ELSE 0 END AS tier,
         CASE WHEN t.price = 0 THEN NULL ELSE abs(c.price - t.price) / t.price END AS pdiff
  FROM canon t JOIN canon c ON c.sale_status = 1 AND c.item_id <> t.item_id),
scored AS (SELECT *, tier + CASE WHEN pdiff <= 0.2 THEN 5 WHEN pdiff <= 0.5 THEN 3 WHEN pdiff <= 1.0 THEN 2
                                 ELSE 0 END AS pts FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY pts DESC, item_id) AS rk
           FROM scored WHERE pts > 0)
SELECT target_id, CAST(rk AS INTEGER) AS rank, item_id,
       CASE tier WHEN 10 THEN 'L3' WHEN 7 THEN 'L2' WHEN 5 THEN 'L1' ELSE 'None' END AS same_category,
       floor(CAST(pts AS DOUBLE) / 15 * 10000 + 0.5) / 10000 AS similarity_score, tp AS price_original,
       p AS price_similar, floor((abs(p - tp) * 20000 + tp) / nullif(tp * 2, 0)) / 10000 AS price_diff_percent
FROM ranked WHERE rk <= 15
"""

_PRODUCTS_CTE = """
ordered AS (SELECT *, row_number() OVER () AS pos FROM catalog_items),
prod AS (
  SELECT item_id AS id, pos,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN CAST(trim(price) AS DOUBLE) END AS price,
         coalesce(category_l1, '') AS l1, coalesce(category_l2, '') AS l2, coalesce(category_l3, '') AS l3,
         coalesce(category_l1, 'Unknown') AS category, coalesce(sale_status, 1) AS sale_status,
         CASE upper(trim(size)) WHEN 'NB' THEN 0 WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3
              WHEN 'XL' THEN 4 WHEN 'XXL' THEN 5 WHEN 'XXXL' THEN 6 END AS size_rank,
         coalesce(contains(coalesce(category_l1, ''), 'Tã'), false)
           OR coalesce(contains(coalesce(category_l1, 'Unknown'), 'Tã'), false) AS is_sized
  FROM ordered),
viewed AS (SELECT DISTINCT item_id AS target_id FROM product_views WHERE item_id IS NOT NULL)
"""

SIMILAR_PRODUCTS_SQL = "WITH " + _PRODUCTS_CTE + """,
p2 AS (SELECT *, CASE WHEN l1 <> '' THEN l1 ELSE category END AS l1c FROM prod),
tgt AS (SELECT * FROM p2 WHERE id IN (SELECT target_id FROM viewed)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1),
pairs AS (
  SELECT t.id AS target_id, c.id AS item_id,
         CASE WHEN c.l3 = t.l3 AND c.l3 <> '' THEN 10 WHEN c.l2 = t.l2 AND c.l2 <> '' THEN 7
              WHEN c.l1c = t.l1c AND c.l1c <> '' THEN 5 ELSE 0 END +
         CASE WHEN (CASE WHEN c.price > 0 AND t.price > 0 THEN abs(c.price - t.price) / t.price ELSE 1e9 END) <= 0.2
              THEN 5
              WHEN (CASE WHEN c.price > 0 AND t.price > 0 THEN abs(c.price - t.price) / t.price ELSE 1e9 END) <= 0.5
              THEN 3
              WHEN (CASE WHEN c.price > 0 AND t.price > 0 THEN abs(c.price - t.price) / t.price ELSE 1e9 END) <= 1.0
              THEN 2 ELSE 0 END AS pts
  FROM tgt t JOIN p2 c ON c.sale_status = 1 AND c.id <> t.id),
best AS (SELECT target_id, item_id, max(pts) AS pts FROM pairs WHERE pts > 0 GROUP BY 1, 2)
SELECT target_id, CAST(row_number() OVER (PARTITION BY target_id ORDER BY pts DESC, item_id) AS INTEGER) AS rank,
       item_id, CAST(pts AS DOUBLE) / 15 AS score
FROM best QUALIFY rank <= 10
"""

UPSELL_BY_PRICE_SQL = "WITH " + _CANON + """,
pop AS (SELECT item_id, count(*) AS n FROM basket_lines GROUP BY item_id),
items AS (SELECT canon.*, coalesce(pop.n, 0) AS pc FROM canon LEFT JOIN pop ON canon.item_id = pop.item_id
          WHERE sale_status = 1 AND price > 0),
pairs AS (
  SELECT t.item_id AS target_id, t.price AS tp, c.item_id, c.price, c.pc,
         CASE WHEN c.category_l3 = t.category_l3 THEN CAST(1.0 AS DOUBLE) WHEN c.category_l2 = t.category_l2
              THEN CAST(0.7 AS DOUBLE) WHEN c.category_l1 = t.category_l1 THEN CAST(0.5 AS DOUBLE)
              ELSE CAST(0.0 AS DOUBLE) END AS cs,
         (c.price - t.price) / t.price AS ps, ln(1 + CAST(c.pc AS DOUBLE)) AS pops
  FROM items t JOIN items c ON c.price > t.price AND c.price <= 2 * t.price),
scored AS (SELECT *, CAST(0.5 AS DOUBLE) * cs + CAST(0.3 AS DOUBLE) * ps + CAST(0.2 AS DOUBLE) * pops AS us FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY us DESC, item_id) AS rk FROM scored)
SELECT target_id, CAST(rk AS INTEGER) AS rank, item_id, price,
       floor(us * 10000 + 0.5) / 10000 AS upsell_score, floor(cs * 10000 + 0.5) / 10000 AS category_score,
       floor(((price - tp) * 20000 + tp) / (tp * 2)) / 10000 AS price_score, floor(pops * 10000 + 0.5) / 10000 AS popularity_score,
       CAST(pc AS BIGINT) AS purchase_count
FROM ranked WHERE rk <= 10
"""

_RULES = "rules AS (" + sf.FBT_RULES_SQL + ")"

FBT_LOOKUP_SQL = "WITH " + _RULES + """
SELECT a AS target_id, CAST(row_number() OVER (PARTITION BY a ORDER BY cnt DESC, b) AS INTEGER) AS rank, b AS item_id,
       cnt, conf AS confidence, t_a AS total_baskets
FROM rules WHERE a IS NOT NULL QUALIFY rank <= 10
"""

RECOMMEND_FBT_SQL = "WITH " + _RULES + "," + _PRODUCTS_CTE + """
SELECT a AS target_id, CAST(row_number() OVER (PARTITION BY a ORDER BY conf DESC, cnt DESC, b) AS INTEGER) AS rank,
       b AS item_id, conf AS score, cnt
FROM rules WHERE a IN (SELECT target_id FROM viewed) AND b IN (SELECT id FROM prod) AND b <> ''
QUALIFY rank <= 10
"""

_SIZE_UPSELL = "WITH " + _RULES + "," + _PRODUCTS_CTE + """,
per_id AS (SELECT id, arg_min(l2, pos) AS f2, arg_min(l3, pos) AS f3, arg_min(size_rank, pos) AS fr,
                  arg_min(is_sized, pos) AS fs, arg_max(l2, pos) AS c2, arg_max(l3, pos) AS c3,
                  arg_max(size_rank, pos) AS cr, arg_max(is_sized, pos) AS cz, arg_max(sale_status, pos) AS cst
           FROM prod GROUP BY id),
cand AS (
  SELECT r.a AS target_id, r.b AS item_id, r.cnt, t.fr AS t_rank, c.cr AS c_rank,
         NOT (coalesce(t.fs, false) AND coalesce(c.cz, false)) OR t.fr IS NULL AS unsized
  FROM rules r JOIN per_id t ON r.a = t.id JOIN per_id c ON r.b = c.id
  WHERE r.cnt > 0 AND r.a IN (SELECT target_id FROM viewed) AND c.cst = 1
    AND NOT coalesce((t.f3 <> '' AND c.c3 <> '' AND t.f3 <> c.c3 AND t.f2 <> c.c2)
                     OR (t.f3 = '' AND t.f2 <> '' AND c.c2 <> '' AND t.f2 <> c.c2), false)),
scored AS (
  SELECT target_id, item_id,
         CASE WHEN unsized OR c_rank IS NULL OR c_rank - t_rank <= 0 THEN CAST(cnt AS DOUBLE)
              ELSE CAST(cnt AS DOUBLE) * (c_rank - t_rank) / 6 END AS score,
         CASE WHEN unsized THEN 1.0 WHEN c_rank IS NULL OR c_rank - t_rank <= 0 THEN NULL
              ELSE CAST(c_rank - t_rank AS DOUBLE) / 6 END AS upsale_score,
         CASE WHEN unsized OR c_rank IS NULL THEN NULL ELSE CAST(c_rank - t_rank AS INTEGER) END AS size_diff
  FROM cand {where})
SELECT target_id, CAST(row_number() OVER (PARTITION BY target_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score, upsale_score, size_diff
FROM scored QUALIFY rank <= 10
"""

UPSELL_BY_SIZE_SQL = _SIZE_UPSELL.format(where="")
UPSELL_BY_SIZE_LARGER_ONLY_SQL = _SIZE_UPSELL.format(
    where="WHERE NOT unsized AND c_rank IS NOT NULL AND c_rank - t_rank > 0")

RECOMMENDATIONS_CLI_SQL = f"""
SELECT target_id, 'fbt' AS method, rank, item_id, confidence AS score FROM ({FBT_LOOKUP_SQL}) f
WHERE target_id IN (SELECT item_id FROM catalog_items)
UNION ALL
SELECT target_id, 'similar', rank, item_id, similarity_score FROM ({SIMILAR_ITEMS_SQL}) s
UNION ALL
SELECT target_id, 'upsell', rank, item_id, upsell_score FROM ({UPSELL_BY_PRICE_SQL}) u
"""

STOREFRONT_RECOMMENDATIONS_SQL = f"""
SELECT target_id, 'fbt' AS panel, rank, item_id, score FROM ({RECOMMEND_FBT_SQL}) f
UNION ALL
SELECT target_id, 'similar', rank, item_id, score FROM ({SIMILAR_PRODUCTS_SQL}) s
UNION ALL
SELECT target_id, 'upsell', rank, item_id, score FROM ({UPSELL_BY_SIZE_SQL}) u
"""
