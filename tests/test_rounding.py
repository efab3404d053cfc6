"""Exact ties round up, and missing items stay out of the top list."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from cartograph.functions import quotient_half_up
from cartograph.operators import baskets as bk, recommend as rc


def _half_up(a: int, b: int, places: int) -> float:
    return int(Fraction(a, b) * 10**places + Fraction(1, 2)) / 10**places


def test_quotients_round_ties_up(spark):
    pairs = [(303000, 800000), (57, 800), (0, 7), (1, 3), (5, 5), *((k, 32000) for k in range(1, 400)), *((k, 1 << 21) for k in range(1, 300))]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    for places in (4, 6):
        rows = df.select("a", "b", quotient_half_up(F.col("a"), F.col("b"), places).alias("q")).collect()
        assert all(r.q == _half_up(r.a, r.b, places) for r in rows)
    assert spark.range(1).select(quotient_half_up(F.lit(1), F.lit(0), 4)).first()[0] is None


def test_price_difference_of_similar_items_rounds_a_tie_up(spark):
    items = spark.createDataFrame([("a", 800000.0, "x", "y", "z", 1), ("b", 497000.0, "x", "y", "z", 1)],
                                  "item_id string, price double, category_l1 string, category_l2 string, category_l3 string, sale_status int")
    found = {r.target_id: r.price_diff_percent for r in rc.similar_items(items).collect()}
    assert found["a"] == 0.3788


def test_top_sellers_leave_out_missing_items(spark):
    tx = spark.createDataFrame([(None,)] * 9 + [("a",)] * 3 + [("b",)], "item_id string")
    assert [tuple(r) for r in bk.approx_top_sellers(tx, 2).collect()] == [("a", 3), ("b", 1)]
