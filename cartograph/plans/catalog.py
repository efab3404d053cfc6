"""Catalog, cart and search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import carts as ct
from cartograph.operators import catalog as cat
from cartograph.operators import changes as ch
from cartograph.operators import search as se
from cartograph.functions import trim_ws
from cartograph.plans import inputs
from cartograph.sources import newest_files, read_table, union_transactions
from cartograph.plans.storefront import CANONICAL_ITEMS_SQL
from cartograph.sources.tables import ORDER_COLS

SEARCH_TEXT = "tã quần"


def flag_excluded_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog row: whether its folded L1 and L2 words hold an excluded token."""
    return cat.flag_excluded(inputs.read_input(spark, folder, "catalog_items"))


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: category key, best sale status and exclusion flag for the graph."""
    return cat.category_dimension(inputs.catalog(spark, folder))


def tag_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product row: diaper size rank and whether it is a sized diaper product."""
    products = cat.build_products(inputs.read_input(spark, folder, "catalog_items"))
    return cat.tag_sizes(products).select("id", "size", "size_rank", "is_sized")


def search_catalog(spark: SparkSession, folder: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Active product rows matched by the storefront filter for ``text``."""
    products = cat.build_products(inputs.read_input(spark, folder, "catalog_items"))
    return cat.search_products(products, text).select("id", "name", "category", "price")


def search_log_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every logged search against the active product rows (identified by file position)."""
    items = inputs.catalog(spark, folder).withColumn("_pid", F.struct(*[F.col(c) for c in ORDER_COLS]))
    products = cat.build_products(items, passthrough=["_pid"])
    return se.search_matches(inputs.search_log(spark, folder), products)


def search_zero_results(spark: SparkSession, folder: str) -> DataFrame:
    """Search texts (trimmed, lowercased) that returned no active product, with how often they were
    typed: the catalog gaps customers run into."""
    searches = inputs.search_log(spark, folder).withColumn("query_text", F.lower(trim_ws(F.col("query_text"))))
    items = inputs.catalog(spark, folder).withColumn("_pid", F.struct(*[F.col(c) for c in ORDER_COLS]))
    matches = se.search_matches(searches, cat.build_products(items, passthrough=["_pid"]))
    empty = searches.join(matches.where(F.col("matches") == 0), "search_id", "left_semi")
    return (empty.groupBy("query_text")
            .agg(F.count(F.lit(1)).alias("searches")))


def view_purchase_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewed item: distinct product views, units sold in the current period and units per view.

    Views are deduplicated by view_id (tracker double-fires); both sides are aggregated per item before
    the join, so the join is between two per-item tables.
    """
    views = (inputs.product_views(spark, folder).where(F.col("item_id").isNotNull())
             .groupBy("item_id").agg(F.countDistinct("view_id").alias("views")))
    sold = (inputs.current_lines(spark, folder).where(F.col("item_id").isNotNull())
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("units")))
    joined = views.join(sold, "item_id", "left").withColumn("units", F.coalesce("units", F.lit(0)))
    return joined.select("item_id", F.col("views").cast("long"), F.col("units").cast("long"),
                         (F.col("units") / F.col("views")).alias("units_per_view"))


def union_transaction_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Prior and current sales lines appended on their shared columns."""
    return union_transactions(("archive_lines", inputs.archive_lines(spark, folder)),
                              ("basket_lines", inputs.current_lines(spark, folder)))


def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left in every cart after replaying its add and remove events."""
    return ct.cart_lines(inputs.cart_events(spark, folder))


def cart_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value per cart from the replayed lines and each item's first catalog price."""
    prices = cat.canonical_items(inputs.catalog(spark, folder)).select("item_id", "price")
    return ct.cart_totals(cart_lines(spark, folder), prices)


def abandoned_carts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Carts whose items the customer never bought afterwards, with the value left behind."""
    prices = cat.canonical_items(inputs.catalog(spark, folder)).select("item_id", "price")
    return ct.abandoned_carts(inputs.cart_events(spark, folder), inputs.current_lines(spark, folder), prices)


def catalog_changes(spark: SparkSession, folder: str, pattern: str = "catalog_items*") -> DataFrame:
    """Items added, removed or changed between the two newest catalog exports of ``folder``, with price and status."""
    new, old = (read_table(spark, path, cat.ITEM_REQUIRED) for path in newest_files(spark, folder, pattern, 2))
    return ch.changed_rows(old, new, "item_id").select(
        "item_id", "change", "changed_columns", F.col("old.price").alias("old_price"), F.col("new.price").alias("new_price"),
        F.col("old.sale_status").alias("old_status"), F.col("new.sale_status").alias("new_status"))


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored spelling of a catalog category with the one to use for all of them."""
    return cat.category_spellings(inputs.read_input(spark, folder, "catalog_items"))


# Reference SQL (DuckDB dialect).

FLAG_EXCLUDED_ITEMS_SQL = """
SELECT item_id, category_l1, category_l2,
       list_has_any(regexp_extract_all(strip_accents(lower(coalesce(category_l1, 'Unknown') || ' ' ||
                                                          coalesce(category_l2, 'Unknown'))), '[\\pL\\pN]+'),
                    ['sua', 'ta', 'milk', 'diaper']) AS is_excluded
FROM catalog_items
"""

TAG_SIZES_SQL = """
SELECT item_id AS id, size,
       CAST(CASE upper(trim(size)) WHEN 'NB' THEN 0 WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3
            WHEN 'XL' THEN 4 WHEN 'XXL' THEN 5 WHEN 'XXXL' THEN 6 END AS INTEGER) AS size_rank,
       coalesce(contains(category_l1, 'Tã'), false) AS is_sized
FROM catalog_items
"""

_PRODUCT_ROWS = """
SELECT item_id AS id, category AS name, coalesce(category_l1, 'Unknown') AS category,
       CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(price) AS DOUBLE) END AS price,
       coalesce(sale_status, 1) AS sale_status
FROM catalog_items
"""

SEARCH_CATALOG_SQL = """
SELECT id, name, category, price FROM (""" + _PRODUCT_ROWS + """) p
WHERE sale_status = 1 AND (contains(lower(name), 'tã quần') OR contains(lower(category), 'tã quần')
                           OR contains(id, 'tã quần'))
"""

SEARCH_LOG_MATCHES_SQL = """
WITH p AS (SELECT * FROM (""" + _PRODUCT_ROWS + """) WHERE sale_status = 1)
SELECT s.search_id,
       CAST(CASE WHEN s.query_text IS NULL OR regexp_matches(s.query_text, '^\\s*$') THEN (SELECT count(*) FROM p)
            ELSE (SELECT count(*) FROM p WHERE contains(lower(p.name), lower(s.query_text))
                  OR contains(lower(p.category), lower(s.query_text)) OR contains(p.id, s.query_text)) END
            AS BIGINT) AS matches
FROM search_log s
"""

UNION_TRANSACTION_PERIODS_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, item_id, updated_date FROM archive_lines
UNION ALL
SELECT CAST(customer_id AS VARCHAR), item_id, updated_date FROM basket_lines
"""

_CART_LINES_CTE = """
ev AS (SELECT DISTINCT ON (cart_id, seq) cart_id, seq, item_id, lower(trim(action)) AS action FROM cart_events),
ok AS (SELECT * FROM ev WHERE action IN ('add', 'remove') AND item_id IS NOT NULL),
lr AS (SELECT cart_id, item_id, max(seq) AS last_remove FROM ok WHERE action = 'remove' GROUP BY 1, 2),
lines AS (SELECT a.cart_id, a.item_id, CAST(count(*) AS BIGINT) AS units
          FROM ok a LEFT JOIN lr ON a.cart_id = lr.cart_id AND a.item_id = lr.item_id
          WHERE a.action = 'add' AND (lr.last_remove IS NULL OR a.seq > lr.last_remove)
          GROUP BY 1, 2)
"""

CART_LINES_SQL = "WITH " + _CART_LINES_CTE + " SELECT * FROM lines"

CART_TOTALS_SQL = "WITH " + _CART_LINES_CTE + """,
canon AS (""" + CANONICAL_ITEMS_SQL + """)
SELECT l.cart_id, CAST(sum(l.units) AS BIGINT) AS units, CAST(sum(l.units * coalesce(c.price, 0.0)) AS DOUBLE) AS total
FROM lines l LEFT JOIN canon c ON l.item_id = c.item_id GROUP BY l.cart_id
"""

SEARCH_ZERO_RESULTS_SQL = """
WITH typed AS (SELECT * REPLACE (lower(trim(query_text)) AS query_text) FROM search_log),
m AS (""" + SEARCH_LOG_MATCHES_SQL.replace("search_log", "typed") + """)
SELECT s.query_text, count(*) AS searches
FROM typed s JOIN m ON s.search_id = m.search_id WHERE m.matches = 0 GROUP BY 1
"""

VIEW_PURCHASE_CONVERSION_SQL = """
WITH v AS (SELECT item_id, count(DISTINCT view_id) AS views FROM product_views WHERE item_id IS NOT NULL GROUP BY 1),
s AS (SELECT item_id, count(*) AS units FROM basket_lines WHERE item_id IS NOT NULL GROUP BY 1)
SELECT v.item_id, CAST(v.views AS BIGINT) AS views, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       coalesce(s.units, 0) / v.views AS units_per_view
FROM v LEFT JOIN s ON v.item_id = s.item_id
"""

ABANDONED_CARTS_SQL = "WITH " + _CART_LINES_CTE + """,
canon AS (""" + CANONICAL_ITEMS_SQL + """),
carts AS (SELECT cart_id, arg_max(coalesce(customer_id, -1), seq) AS customer_id, max(event_ts) AS last_event_at
          FROM cart_events GROUP BY 1)
SELECT l.cart_id, nullif(c.customer_id, -1) AS customer_id, c.last_event_at, count(*) AS n_items,
       CAST(sum(l.units) AS BIGINT) AS units, CAST(sum(l.units * coalesce(p.price, 0.0)) AS DOUBLE) AS value
FROM lines l JOIN carts c ON l.cart_id = c.cart_id LEFT JOIN canon p ON p.item_id = l.item_id
WHERE NOT EXISTS (SELECT 1 FROM basket_lines b WHERE b.customer_id = c.customer_id AND b.item_id = l.item_id
                  AND b.updated_date >= c.last_event_at)
GROUP BY ALL
"""

CATEGORY_SPELLINGS_SQL = """
WITH s AS (SELECT coalesce(category_l1, 'Unknown') AS category_l1, coalesce(category_l2, 'Unknown') AS category_l2,
                  count(*) AS n_rows FROM catalog_items GROUP BY ALL),
k AS (SELECT *, category_l1 || ' | ' || category_l2 AS category_key, trim(lower(nfc_normalize(category_l1))) AS a,
             trim(lower(nfc_normalize(category_l2))) AS b FROM s)
SELECT category_l1, category_l2, category_key, n_rows,
       first_value(category_key) OVER (PARTITION BY a, b ORDER BY n_rows DESC, category_key) AS agreed_key
FROM k
"""
