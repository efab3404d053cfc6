"""Storefront jobs: products, popularity, bought-together rules and their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cartograph.operators import baskets as bk
from cartograph.operators import catalog as cat
from cartograph.plans import inputs
from cartograph.session import work_dir
from cartograph.sources import read_records, write_records

PRODUCT_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()), StructField("price", DoubleType()),
    StructField("size", StringType()), StructField("category", StringType()), StructField("rating", DoubleType()),
    StructField("category_l1", StringType()), StructField("category_l2", StringType()),
    StructField("category_l3", StringType()), StructField("sale_status", IntegerType()),
    StructField("description", StringType()), StructField("tags", ArrayType(StringType())),
])

RULE_SCHEMA = StructType([
    StructField("a", StringType()), StructField("b", StringType()), StructField("cnt", LongType()),
    StructField("conf", DoubleType()), StructField("t_a", LongType()), StructField("sale_status", IntegerType()),
])

POPULARITY_SCHEMA = StructType([StructField("item_id", StringType()), StructField("purchase_count", LongType())])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") + "/" + name if out_dir else work_dir(spark, name)


def canonical_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item id from its first catalog row, price as a number."""
    return cat.canonical_items(inputs.catalog(spark, folder))


def read_items_checked(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog export unchanged, after checking the graph and recommender columns exist."""
    return inputs.read_input(spark, folder, "catalog_items")


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront product records computed from the catalog (not written)."""
    return cat.build_products(inputs.read_input(spark, folder, "catalog_items"))


def products_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the storefront product records as JSON Lines and return them as written."""
    path = _out(spark, out_dir, "products")
    write_records(products(spark, folder), path)
    return read_records(spark, path, PRODUCT_SCHEMA)


def popularity_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write units sold per item (most bought first) as JSON records and return them."""
    path = _out(spark, out_dir, "popularity")
    write_records(bk.popularity(inputs.current_lines(spark, folder)), path)
    return read_records(spark, path, POPULARITY_SCHEMA).orderBy(F.col("purchase_count").desc(),
                                                                F.col("item_id").asc())


def rules(spark: SparkSession, folder: str, min_cnt: int = 10, k: int = 10,
          distinct_items: bool = False) -> DataFrame:
    """Bought-together rules from the current sales lines and the catalog's sale status."""
    return bk.fbt_rules(inputs.current_lines(spark, folder), canonical_items(spark, folder), min_cnt, k,
                        distinct_items)


def fbt_rules_job(spark: SparkSession, folder: str, out_dir: str | None = None, min_cnt: int = 10,
                  k: int = 10) -> DataFrame:
    """Build bought-together rules, write them as JSON records and return them as written."""
    path = _out(spark, out_dir, "fbt_rules")
    write_records(rules(spark, folder, min_cnt, k), path)
    return read_records(spark, path, RULE_SCHEMA)


def fbt_rules_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rules counting baskets instead of lines: each item once per basket, no self-pairs."""
    return rules(spark, folder, distinct_items=True)


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets of two or more current sales lines with their sorted item lists."""
    return bk.build_baskets(inputs.current_lines(spark, folder))


def item_support(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per item inside baskets of two or more lines."""
    return bk.item_support(bk.basket_items(inputs.current_lines(spark, folder)))


def item_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Directed item co-occurrence counts with multiplicity, before any threshold."""
    return bk.item_pairs(bk.basket_items(inputs.current_lines(spark, folder)))


def popularity_topk_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Approximate top-k sellers in one pass over the current sales lines."""
    return bk.approx_top_sellers(inputs.current_lines(spark, folder), k)


def load_storefront_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the product records as JSON Lines and as JSON arrays, read both back with the products
    schema, and return the array form (which must equal the lines form and the computed products).

    Rules and popularity files that are absent load as empty tables; an absent products file fails.
    """
    base = _out(spark, out_dir, "storefront_records")
    rows = products(spark, folder)
    write_records(rows, f"{base}/products_lines")
    write_records(rows, f"{base}/products_array", layout="array")
    read_records(spark, f"{base}/rules", RULE_SCHEMA, optional=True)
    read_records(spark, f"{base}/popularity", POPULARITY_SCHEMA, optional=True)
    read_records(spark, f"{base}/products_lines", PRODUCT_SCHEMA)
    return read_records(spark, f"{base}/products_array", PRODUCT_SCHEMA)


def popularity_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback popularity derived from the bought-together rules."""
    return bk.popularity_from_rules(rules(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the input tables; tests compare each query
# with its statement. They restate the rules as plain joins and aggregations.

_BASKET_ITEMS_SQL = """
lines AS (SELECT CAST(customer_id AS VARCHAR) AS c, updated_date AS d, item_id FROM basket_lines),
bi AS (SELECT c, d, item_id, count(*) AS m FROM lines GROUP BY c, d, item_id),
bs AS (SELECT c, d FROM bi GROUP BY c, d HAVING sum(m) >= 2),
b2 AS (SELECT bi.* FROM bi JOIN bs ON bi.c IS NOT DISTINCT FROM bs.c AND bi.d IS NOT DISTINCT FROM bs.d)
"""

BASKETS_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, updated_date, count(*) AS n_lines,
       list_sort(list(item_id), 'ASC', 'NULLS FIRST') AS items
FROM basket_lines GROUP BY 1, 2 HAVING count(*) >= 2
"""

ITEM_SUPPORT_SQL = "WITH " + _BASKET_ITEMS_SQL + """
SELECT item_id, CAST(sum(m) AS BIGINT) AS t_a FROM b2 GROUP BY item_id
"""

ITEM_PAIR_COUNTS_SQL = "WITH " + _BASKET_ITEMS_SQL + """
SELECT x.item_id AS a, y.item_id AS b,
       CAST(sum(CASE WHEN x.item_id IS NOT DISTINCT FROM y.item_id THEN x.m * (x.m - 1) ELSE x.m * y.m END)
            AS BIGINT) AS cnt
FROM b2 x JOIN b2 y ON x.c IS NOT DISTINCT FROM y.c AND x.d IS NOT DISTINCT FROM y.d
GROUP BY 1, 2 HAVING sum(CASE WHEN x.item_id IS NOT DISTINCT FROM y.item_id THEN x.m * (x.m - 1)
                               ELSE x.m * y.m END) > 0
"""

# First catalog row per item in file order, price read as trimmed decimal text.
CANONICAL_ITEMS_SQL = """
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM catalog_items),
firsts AS (SELECT * FROM ordered QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY pos) = 1)
SELECT item_id,
       CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(price) AS DOUBLE) END AS price,
       category_l1, category_l2, category_l3, category, brand, manufacturer, sale_status, size
FROM firsts
"""

_RULES_BODY = """
sup AS (SELECT item_id AS a, sum({m}) AS t_a FROM b2 GROUP BY item_id),
pairs AS (
  SELECT x.item_id AS a, y.item_id AS b,
         sum(CASE WHEN x.item_id IS NOT DISTINCT FROM y.item_id THEN {m_x} * ({m_x} - 1) ELSE {m_x} * {m_y} END) AS cnt
  FROM b2 x JOIN b2 y ON x.c IS NOT DISTINCT FROM y.c AND x.d IS NOT DISTINCT FROM y.d
  GROUP BY 1, 2),
active AS (SELECT item_id FROM ({canonical}) WHERE sale_status = 1),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.a ORDER BY p.cnt DESC, p.b ASC) AS rk
  FROM pairs p WHERE p.cnt >= 10 AND p.b IN (SELECT item_id FROM active))
SELECT r.a, r.b, CAST(r.cnt AS BIGINT) AS cnt, (r.cnt * 20000 + s.t_a) // (s.t_a * 2) / 10000 AS conf,
       CAST(s.t_a AS BIGINT) AS t_a, 1 AS sale_status
FROM ranked r JOIN sup s ON r.a IS NOT DISTINCT FROM s.a WHERE r.rk <= 10
"""

FBT_RULES_SQL = "WITH " + _BASKET_ITEMS_SQL + "," + _RULES_BODY.format(
    m="m", m_x="x.m", m_y="y.m", canonical=CANONICAL_ITEMS_SQL)

FBT_RULES_DISTINCT_ITEMS_SQL = "WITH " + _BASKET_ITEMS_SQL + "," + _RULES_BODY.format(
    m="1", m_x="1", m_y="1", canonical=CANONICAL_ITEMS_SQL)

POPULARITY_SQL = """
SELECT item_id, count(*) AS purchase_count FROM basket_lines GROUP BY item_id
"""

POPULARITY_FROM_RULES_SQL = """
SELECT a AS item_id, CAST(max(t_a) AS BIGINT) AS purchase_count FROM ({rules}) r
WHERE a IS NOT NULL GROUP BY a HAVING max(t_a) > 0
""".format(rules=FBT_RULES_SQL)

PRODUCTS_SQL = """
SELECT item_id AS id, category AS name,
       CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(price) AS DOUBLE) END AS price,
       size, coalesce(category_l1, 'Unknown') AS category, 0.0 AS rating,
       coalesce(category_l1, '') AS category_l1, coalesce(category_l2, '') AS category_l2,
       coalesce(category_l3, '') AS category_l3, CAST(coalesce(sale_status, 1) AS INTEGER) AS sale_status,
       'Brand: ' || coalesce(brand, '') || ' | Manufacturer: ' || coalesce(manufacturer, '') ||
       ' | Cat L2: ' || coalesce(category_l2, '') || ' | Cat L3: ' || coalesce(category_l3, '') AS description,
       list_sort(list_distinct(list_filter([coalesce(category_l1, 'Unknown'), brand],
                                           lambda x: x IS NOT NULL AND x <> ''))) AS tags
FROM catalog_items
"""
