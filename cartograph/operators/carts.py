"""Cart replay: final cart lines from add/remove events, and cart totals.

Events equal in (cart_id, seq) are client retries of one event. Per cart and item, the units left are
the adds after the item's last remove (in seq order). One window and one count share a single shuffle by
(cart, item), so a cart of any size is split across tasks by item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import trim_ws


def clean_events(events: DataFrame) -> DataFrame:
    """Adds and removes of a known item id, action trimmed and lowercased; retries are still in."""
    action = F.lower(trim_ws(F.col("action")))
    return (events.select("cart_id", "seq", F.col("item_id").cast("string").alias("item_id"), action.alias("action"))
            .where(F.col("action").isin("add", "remove") & F.col("item_id").isNotNull()))


def cart_lines(events: DataFrame) -> DataFrame:
    """(cart_id, item_id, units) for every line left with units > 0."""
    last_remove = F.max(F.when(F.col("action") == "remove", F.col("seq"))).over(Window.partitionBy("cart_id", "item_id"))
    after = clean_events(events).withColumn("_last_remove", last_remove).where(
        (F.col("action") == "add") & (F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove"))))
    # Retries of an add have its seq; the struct also counts an add without one.
    return after.groupBy("cart_id", "item_id").agg(F.count_distinct(F.struct("seq")).alias("units"))


def cart_totals(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Units and value per cart; an unpriced or unknown item adds 0 to the value but its units count.

    ``prices`` has one row per item_id with a double ``price``.
    """
    priced = lines.join(prices.select("item_id", "price"), "item_id", "left")
    return priced.groupBy("cart_id").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum(F.col("units") * F.coalesce(F.col("price"), F.lit(0.0))).cast("double").alias("total"))


def abandoned_carts(events: DataFrame, tx: DataFrame, prices: DataFrame) -> DataFrame:
    """Carts with lines that their customer didn't buy afterwards: customer, end of the cart, and what was left behind.

    A cart belongs to the customer of its last event and ends with its latest one. A line was bought if the customer has
    a sales line of the item from then on; how many units doesn't matter. Guests have bought nothing. Sales are reduced
    to the last purchase of each customer and item before they meet the carts.
    """
    carts = events.groupBy("cart_id").agg(F.max_by("customer_id", "seq").alias("customer_id"),
                                          F.max("event_ts").alias("last_event_at"))
    last = tx.where("customer_id IS NOT NULL AND item_id IS NOT NULL AND updated_date IS NOT NULL").groupBy(
        "customer_id", "item_id").agg(F.max("updated_date").alias("last_bought"))
    left = cart_lines(events).join(carts, "cart_id").join(last, ["customer_id", "item_id"], "left")
    left = left.where(F.col("last_bought").isNull() | (F.col("last_bought") < F.col("last_event_at")))
    priced = left.join(prices.select("item_id", "price"), "item_id", "left")
    return priced.groupBy("cart_id").agg(
        F.first("customer_id").alias("customer_id"), F.first("last_event_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("n_items"), F.sum("units").alias("units"),
        F.sum(F.col("units") * F.coalesce("price", F.lit(0.0))).alias("value"))
