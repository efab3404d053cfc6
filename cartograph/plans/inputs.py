"""Named input tables of one data folder, each read with its required columns checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartograph.operators.catalog import ITEM_REQUIRED
from cartograph.sources import read_table

TABLE_COLUMNS = {
    "catalog_items": ITEM_REQUIRED,
    "basket_lines": ("customer_id", "item_id", "updated_date"),
    "archive_lines": ("customer_id", "item_id", "updated_date"),
    "cart_events": ("cart_id", "seq", "item_id", "action"),
    "product_views": ("view_id", "item_id"),
    "search_log": ("search_id", "query_text"),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """Read table ``name`` of ``folder``; fails naming the file or the missing columns."""
    return read_table(spark, table_path(folder, name), TABLE_COLUMNS.get(name, ()), with_order)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog export with each row's file position, for first-row rules."""
    return read_input(spark, folder, "catalog_items", with_order=True)


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current-period sales lines."""
    return read_input(spark, folder, "basket_lines")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Prior-period sales lines."""
    return read_input(spark, folder, "archive_lines")


def cart_events(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront cart add/remove events."""
    return read_input(spark, folder, "cart_events")


def product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront product page views."""
    return read_input(spark, folder, "product_views")


def search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront searches."""
    return read_input(spark, folder, "search_log")
