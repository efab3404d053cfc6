"""Catalog operators: canonical items, storefront products, the graph's category dimension,
exclusion flags, size tags and the storefront product search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import compose_accents, parse_price, size_rank, word_tokens
from cartograph.sources.tables import ORDER_COLS

ITEM_COLUMNS = ("item_id", "price", "category_l1", "category_l2", "category_l3", "category", "brand",
                "manufacturer", "sale_status", "size")

# Category tokens that keep an item out of the cross-sell graph (milk and diapers sell with everything).
EXCLUDED_TOKENS = ("sua", "ta", "milk", "diaper")

# Catalog columns the graph and recommender jobs need.
ITEM_REQUIRED = ("item_id", "category_l1", "category_l2", "sale_status", "price", "category_l3")


def _require_order(items: DataFrame) -> None:
    missing = [c for c in ORDER_COLS if c not in items.columns]
    if missing:
        raise ValueError("items need their file order: read them with read_table(..., with_order=True)")


def _first_row(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per item_id holding the listed columns of its first row in file order."""
    _require_order(items)
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("_first")
    return items.groupBy("item_id").agg(first).select("item_id", "_first.*")


def canonical_items(items: DataFrame) -> DataFrame:
    """One row per item id from its first catalog row in file order, price read leniently as a double.

    Ids compare as exact text. This is a hash aggregation on item_id with map-side partial
    aggregation, so repeated ids never meet in one task before the shuffle.
    """
    others = [c for c in ITEM_COLUMNS if c != "item_id" and c in items.columns]
    first = _first_row(items, others)
    price_type = dict(items.dtypes).get("price")
    cols = [F.col("item_id")]
    for c in others:
        if c == "price":
            cols.append(parse_price(F.col("price"), items.schema["price"].dataType if price_type else None)
                        .alias("price"))
        else:
            cols.append(F.col(c))
    return first.select(*cols)


def excluded_flag(l1: F.Column, l2: F.Column, tokens: Sequence[str] = EXCLUDED_TOKENS) -> F.Column:
    """True when the folded words of L1 + ' ' + L2 (nulls as 'Unknown') include a listed token."""
    text = F.concat(F.coalesce(l1, F.lit("Unknown")), F.lit(" "), F.coalesce(l2, F.lit("Unknown")))
    return F.arrays_overlap(word_tokens(text), F.array(*[F.lit(t) for t in tokens]))


def flag_excluded(items: DataFrame, tokens: Sequence[str] = EXCLUDED_TOKENS) -> DataFrame:
    """Per catalog row: whether its accent-folded L1 and L2 words contain a listed token."""
    return items.select("item_id", "category_l1", "category_l2",
                        excluded_flag(F.col("category_l1"), F.col("category_l2"), tokens).alias("is_excluded"))


def category_dimension(items: DataFrame, tokens: Sequence[str] = EXCLUDED_TOKENS) -> DataFrame:
    """Per item: first row's L1 and L2 (null as 'Unknown'), 'L1 | L2' key, best status, exclusion flag.

    The status is the maximum over all of the item's rows with null counted as 0, so an item listed once
    as on sale stays eligible.
    """
    _require_order(items)
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    agg = items.groupBy("item_id").agg(
        F.min_by(F.struct("category_l1", "category_l2"), order).alias("_first"),
        F.max(F.coalesce(F.col("sale_status").cast("int"), F.lit(0))).alias("sale_status"),
    )
    l1 = F.coalesce(F.col("_first.category_l1"), F.lit("Unknown"))
    l2 = F.coalesce(F.col("_first.category_l2"), F.lit("Unknown"))
    return agg.select(
        "item_id",
        l1.alias("category_l1"),
        l2.alias("category_l2"),
        F.concat(l1, F.lit(" | "), l2).alias("category_key"),
        F.col("sale_status").cast("int").alias("sale_status"),
        excluded_flag(F.col("_first.category_l1"), F.col("_first.category_l2"), tokens).alias("is_excluded"),
    )


def category_spellings(items: DataFrame) -> DataFrame:
    """category_l1, category_l2, category_key, n_rows and agreed_key for every spelling of a category ('Unknown' for null).

    Spellings are the same category when both levels agree in composed, lower-case form without spaces around; accents
    count. The one with most catalog rows is agreed upon, on ties the first by code point. Only distinct spellings, which
    the category tree bounds, are composed and ranked.
    """
    levels = [F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("category_l1", "category_l2")]
    spellings = items.select(*levels).groupBy("category_l1", "category_l2").agg(F.count(F.lit(1)).alias("n_rows"))
    key = F.concat_ws(" | ", "category_l1", "category_l2")
    same = [F.trim(F.lower(compose_accents(c))) for c in ("category_l1", "category_l2")]
    keyed = spellings.select("*", key.alias("category_key"), F.struct(*same).alias("_same"))
    agreed = F.first("category_key").over(Window.partitionBy("_same").orderBy(F.col("n_rows").desc(), "category_key"))
    return keyed.select("category_l1", "category_l2", "category_key", "n_rows", agreed.alias("agreed_key"))


def build_products(items: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Storefront product records, one per catalog row (repeats and conflicts kept).

    id = item_id, name = category; price read leniently; category = L1 or 'Unknown'; levels with null
    as ''; status null as 1; rating 0.0; a description line from brand, manufacturer, L2 and L3; tags
    the sorted distinct non-empty values of the new category and the brand. Columns named in
    ``passthrough`` are carried along unchanged.
    """
    cols = set(items.columns)

    def col_or_null(name: str) -> F.Column:
        return F.col(name) if name in cols else F.lit(None).cast("string")

    price = (parse_price(F.col("price"), items.schema["price"].dataType) if "price" in cols
             else F.lit(0.0))
    category = F.coalesce(col_or_null("category_l1").cast("string"), F.lit("Unknown"))
    pieces = [("Brand: ", "brand"), ("Manufacturer: ", "manufacturer"), ("Cat L2: ", "category_l2"),
              ("Cat L3: ", "category_l3")]
    description = F.concat_ws(" | ", *[F.concat(F.lit(label), F.coalesce(F.col(name).cast("string"), F.lit("")))
                                       for label, name in pieces if name in cols])
    tags = F.array_sort(F.array_distinct(F.filter(F.array(category, col_or_null("brand").cast("string")),
                                                  lambda x: x.isNotNull() & (x != ""))))
    status = F.coalesce(col_or_null("sale_status").cast("int"), F.lit(1)) if "sale_status" in cols else F.lit(1)
    return items.select(
        F.col("item_id").cast("string").alias("id"),
        F.coalesce(col_or_null("category").cast("string"), F.lit("(no name)")).alias("name")
        if "category" not in cols else F.col("category").cast("string").alias("name"),
        price.cast("double").alias("price"),
        col_or_null("size").cast("string").alias("size"),
        category.alias("category"),
        F.lit(0.0).alias("rating"),
        *[F.coalesce(col_or_null(c).cast("string"), F.lit("")).alias(c)
          for c in ("category_l1", "category_l2", "category_l3")],
        status.cast("int").alias("sale_status"),
        description.alias("description"),
        tags.alias("tags"),
        *[F.col(c) for c in passthrough],
    )


DIAPER_MARKER = "Tã"


def tag_sizes(products: DataFrame, marker: str = DIAPER_MARKER) -> DataFrame:
    """Add ``size_rank`` (0..6 on the diaper ladder, else null) and ``is_sized`` (L1 or category holds
    the marker text, case-sensitive) to every product row."""
    sized = (F.coalesce(F.col("category_l1").contains(marker), F.lit(False))
             | F.coalesce(F.col("category").contains(marker), F.lit(False)))
    return products.withColumns({"size_rank": size_rank(F.col("size")), "is_sized": sized})


def search_products(products: DataFrame, text: str | None = "") -> DataFrame:
    """Active products whose lowercased name or category contains the lowercased text, or whose id
    contains the text as typed. Blank text returns every active product."""
    active = products.where(F.col("sale_status") == 1)
    if text is None or not text.strip():
        return active
    needle = text.lower()
    hit = (F.coalesce(F.lower("name").contains(needle), F.lit(False))
           | F.coalesce(F.lower("category").contains(needle), F.lit(False))
           | F.coalesce(F.col("id").contains(text), F.lit(False)))
    return active.where(hit)
