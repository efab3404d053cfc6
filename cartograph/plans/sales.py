"""Jobs on whole sales lines: repair with a quarantine, and bundles of items often bought in one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import baskets as bk
from cartograph.operators import catalog as cat
from cartograph.operators.bundles import frequent_bundles
from cartograph.operators.cleaning import clean_lines
from cartograph.operators.reports import sales_report
from cartograph.plans import inputs
from cartograph.plans.storefront import CANONICAL_ITEMS_SQL
from cartograph.session import work_dir
from cartograph.sources import read_table, write_records

LINE_COLUMNS = ("period", "customer_id", "item_id", "updated_date", "location", "problem")


def clean_sales_lines_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Repair the lines of both sales periods and set unusable ones aside with the reason.

    One write makes two tables: ``set=clean`` holds the usable lines and ``set=quarantine`` the others. Returns both.
    """
    path = (out_dir.rstrip("/") + "/sales_lines") if out_dir else work_dir(spark, "sales_lines")
    current = inputs.current_lines(spark, folder).withColumn("period", F.lit("current"))
    prior = inputs.archive_lines(spark, folder).withColumns({"period": F.lit("prior"), "location": F.lit(None).cast("string")})
    columns = LINE_COLUMNS[:-1]
    lines = current.select(*columns).unionByName(prior.select(*columns))
    cleaned = clean_lines(lines, inputs.read_input(spark, folder, "catalog_items"))
    kind = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    cleaned.withColumn("set", kind).write.mode("overwrite").partitionBy("set").parquet(path)
    return read_table(spark, path).select(*LINE_COLUMNS)


def product_bundles_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write sets of three or more items on sale that many baskets hold, as JSON records, and return them."""
    path = (out_dir.rstrip("/") + "/bundles") if out_dir else work_dir(spark, "bundles")
    active = bk.active_items(cat.canonical_items(inputs.catalog(spark, folder)))
    write_records(frequent_bundles(inputs.current_lines(spark, folder), active), path)
    return spark.read.schema("items array<string>, n_items int, n_baskets bigint").json(path)


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales by store and category level with all subtotals, from repaired lines."""
    lines = clean_sales_lines_job(spark, folder).where("period = 'current' AND problem IS NULL")
    return sales_report(lines, cat.canonical_items(inputs.catalog(spark, folder)))


# Reference SQL (DuckDB dialect).

CLEAN_SALES_LINES_SQL = """
WITH lines AS (
  SELECT 'current' AS period, customer_id, item_id, updated_date, location FROM basket_lines
  UNION ALL SELECT 'prior', customer_id, item_id, updated_date, NULL FROM archive_lines),
known AS (SELECT DISTINCT item_id AS id FROM catalog_items),
twin AS (SELECT ltrim(id, '0') AS bare, min(id) AS id FROM known GROUP BY 1 HAVING count(*) = 1),
ids AS (
  SELECT raw, CASE WHEN raw IN (SELECT id FROM known) THEN raw WHEN trim(raw) IN (SELECT id FROM known) THEN trim(raw)
                   WHEN trim(raw) <> '' THEN coalesce(twin.id, trim(raw)) ELSE trim(raw) END AS id
  FROM (SELECT DISTINCT item_id AS raw FROM lines) LEFT JOIN twin ON twin.bare = ltrim(trim(raw), '0'))
SELECT period, customer_id, ids.id AS item_id, updated_date, trim(location) AS location,
       CASE WHEN updated_date IS NULL THEN 'missing date' WHEN item_id IS NULL OR trim(item_id) = '' THEN 'missing item'
            WHEN ids.id NOT IN (SELECT id FROM known) THEN 'unknown item' END AS problem
FROM lines JOIN ids ON ids.raw IS NOT DISTINCT FROM lines.item_id
"""

# Sets of exactly three items: the base of all larger ones.
BUNDLES_OF_THREE_SQL = """
WITH held AS (SELECT DISTINCT customer_id AS c, updated_date AS d, item_id AS i FROM basket_lines
              WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL AND item_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT c, d FROM held)),
sold AS (SELECT * FROM held WHERE i IN (SELECT item_id FROM (""" + CANONICAL_ITEMS_SQL + """) WHERE sale_status = 1))
SELECT [x.i, y.i, z.i] AS items, 3 AS n_items, count(*) AS n_baskets
FROM sold x JOIN sold y ON x.c = y.c AND x.d = y.d AND x.i < y.i JOIN sold z ON x.c = z.c AND x.d = z.d AND y.i < z.i
GROUP BY ALL HAVING count(*) >= 10 AND count(*) * 100000 >= (SELECT n FROM n)
"""

SALES_REPORT_SQL = """
WITH clean AS (""" + CLEAN_SALES_LINES_SQL + """),
canon AS (""" + CANONICAL_ITEMS_SQL + """),
l AS (SELECT coalesce(nullif(location, ''), 'unknown') AS location, customer_id, updated_date, coalesce(price, 0.0) AS price,
             coalesce(nullif(trim(lower(nfc_normalize(category_l1))), ''), 'unknown') AS category_l1,
             coalesce(nullif(trim(lower(nfc_normalize(category_l2))), ''), 'unknown') AS category_l2,
             coalesce(nullif(trim(lower(nfc_normalize(category_l3))), ''), 'unknown') AS category_l3
      FROM clean LEFT JOIN canon USING (item_id) WHERE period = 'current' AND problem IS NULL)
SELECT location, CAST(3 - grouping(category_l1) - grouping(category_l2) - grouping(category_l3) AS INTEGER) AS depth,
       category_l1, category_l2, category_l3, count(*) AS units, sum(price) AS revenue,
       count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '') || '@' || updated_date) AS n_baskets,
       count(DISTINCT customer_id) AS n_customers
FROM l GROUP BY CUBE (location), ROLLUP (category_l1, category_l2, category_l3) HAVING count(*) > 0
"""
