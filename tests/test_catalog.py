"""Catalog, cart and search queries against reference SQL, plus folding, size and cart hand cases."""

from __future__ import annotations

import pytest
from compare import assert_same

from cartograph.functions import parse_price, size_rank
from cartograph.operators import carts as ct
from cartograph.operators import catalog as cat
from cartograph.plans import catalog as c
from cartograph.plans import graph as g

CASES = [
    ("flag_excluded_items", c.FLAG_EXCLUDED_ITEMS_SQL),
    ("category_dimension", g.CATEGORY_DIMENSION_SQL),
    ("tag_sizes", c.TAG_SIZES_SQL),
    ("search_catalog", c.SEARCH_CATALOG_SQL),
    ("search_log_matches", c.SEARCH_LOG_MATCHES_SQL),
    ("union_transaction_periods", c.UNION_TRANSACTION_PERIODS_SQL),
    ("cart_lines", c.CART_LINES_SQL),
    ("cart_totals_job", c.CART_TOTALS_SQL),
    ("search_zero_results", c.SEARCH_ZERO_RESULTS_SQL),
    ("view_purchase_conversion", c.VIEW_PURCHASE_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(c, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", [CASES[0], CASES[4], CASES[6], CASES[7]], ids=lambda x: str(x)[:20])
def test_odd_rows_match_reference_sql(spark, odd, name, sql):
    assert_same(getattr(c, name)(spark, odd), odd, sql)


def test_exclusion_folding(spark):
    decomposed = "Ta\u0303"  # "Tã" written with a combining tilde
    rows = [("1", "Tã", None), ("2", "Sữa bột", "x"), ("3", "Sữa tắm", None), ("4", "MILK-powder", None),
            ("5", decomposed, None), ("6", "Tắm", None), ("7", "Diapers", None), ("8", "Đồ uống", None),
            ("9", None, None)]
    items = spark.createDataFrame(rows, "item_id string, category_l1 string, category_l2 string")
    got = {r.item_id: r.is_excluded for r in cat.flag_excluded(items).collect()}
    assert got == {"1": True, "2": True, "3": True, "4": True, "5": True, "6": False, "7": False, "8": False,
                   "9": False}


def test_price_parsing_and_sizes(spark):
    texts = ["215000", "215000.0", "215,000", "215.000", " 215000 ", "", None, "Liên hệ", "0", "-1"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_price(df["p"], df.schema["p"].dataType)).collect()]
    assert got == [215000.0, 215000.0, None, 215.0, 215000.0, None, None, None, 0.0, -1.0]
    sizes = ["NB", " m ", "Xl", "xxxl", "2XL", "3-6M", "", None]
    df = spark.createDataFrame([(s,) for s in sizes], "s string")
    assert [r[0] for r in df.select(size_rank(df["s"])).collect()] == [0, 2, 4, 6, None, None, None, None]


def test_cart_replay_hand_case(spark):
    events = [("c", 1, "A", "add"), ("c", 2, "A", " ADD"), ("c", 3, "B", "add"), ("c", 4, "A", "Remove "),
              ("c", 5, "A", "add"), ("c", 6, "B", "add"), ("c", 6, "B", "add"), ("c", 7, None, "clear"),
              ("d", 1, "Z", "remove"), ("d", 2, "Z", "add")]
    ev = spark.createDataFrame(events, "cart_id string, seq long, item_id string, action string")
    shuffled = ev.orderBy("seq", ascending=False)
    lines = {(r.cart_id, r.item_id): r.units for r in ct.cart_lines(shuffled).collect()}
    assert lines == {("c", "A"): 1, ("c", "B"): 2, ("d", "Z"): 1}
    prices = spark.createDataFrame([("A", 100.0), ("B", None)], "item_id string, price double")
    totals = {r.cart_id: (r.units, r.total) for r in ct.cart_totals(ct.cart_lines(ev), prices).collect()}
    assert totals == {"c": (3, 100.0), "d": (1, 0.0)}


def test_search_blank_and_case(spark):
    products = spark.createDataFrame(
        [("0510", "Tã quần", "Tã", 1), ("0511", "Bình sữa", "Bình", 1), ("0512", "Tã dán", "Tã", 0)],
        "id string, name string, category string, sale_status int")
    searches = spark.createDataFrame([(1, "  "), (2, None), (3, "TÃ"), (4, "ta"), (5, "051"), (6, "h sữ")],
                                     "search_id long, query_text string")
    from cartograph.operators.search import search_matches
    got = {r.search_id: r.matches for r in search_matches(searches, products).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 0, 5: 2, 6: 1}
