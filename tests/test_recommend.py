"""Recommenders against brute-force reference SQL and the hand-sized cases of each scoring branch."""

from __future__ import annotations

import pytest
from compare import assert_same

from cartograph.operators import recommend as rc
from cartograph.plans import recommend as r

CASES = [
    ("fbt_lookup", r.FBT_LOOKUP_SQL),
    ("recommend_fbt", r.RECOMMEND_FBT_SQL),
    ("similar_items", r.SIMILAR_ITEMS_SQL),
    ("similar_products", r.SIMILAR_PRODUCTS_SQL),
    ("upsell_by_price", r.UPSELL_BY_PRICE_SQL),
    ("upsell_by_size", r.UPSELL_BY_SIZE_SQL),
    ("upsell_by_size_larger_only", r.UPSELL_BY_SIZE_LARGER_ONLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(r, name)(spark, sf001), sf001, sql, places=4)


@pytest.mark.parametrize("name,sql", CASES[2:5], ids=[c[0] for c in CASES[2:5]])
def test_odd_rows_match_reference_sql(spark, odd, name, sql):
    assert_same(getattr(r, name)(spark, odd), odd, sql, places=4)


def _items(spark):
    rows = [("T", 100.0, "X", "Y", "Z", 1), ("P1", 120.0, "X", "Y", "Z", 1), ("P2", 150.0, "X", "Y", "W", 1),
            ("P3", 200.0, "X", "V", "U", 1), ("P4", 110.0, "Q", "R", "S", 1), ("P5", 201.0, "Q", "R", "S", 1),
            ("P6", 110.0, "X", "Y", "Z", 0), ("P7", None, "X", "Y", "Z", 1)]
    return spark.createDataFrame(rows, "item_id string, price double, category_l1 string, category_l2 string, "
                                       "category_l3 string, sale_status int")


def test_similarity_hand_case(spark):
    items = _items(spark)
    targets = spark.createDataFrame([("T",)], "target_id string")
    got = {x.item_id: (x.similarity_score, x.same_category) for x in rc.similar_items(items, targets).collect()}
    assert got == {"P1": (1.0, "L3"), "P2": (0.6667, "L2"), "P3": (0.4667, "L1"), "P4": (0.3333, "None"),
                   "P7": (0.6667, "L3")}


def test_price_upsell_hand_case(spark):
    items = _items(spark)
    pop = spark.createDataFrame([("P2", 9), ("P4", 999)], "item_id string, purchase_count long")
    targets = spark.createDataFrame([("T",)], "target_id string")
    got = {x.item_id: x.upsell_score for x in rc.upsell_by_price(items, pop, targets).collect()}
    assert got == {"P1": 0.56, "P2": 0.9605, "P3": 0.55, "P4": 1.4116}


def test_similar_items_are_looked_up_once_for_each_price_and_category(spark, monkeypatch):
    rows = [(f"{i:03d}", 100.0 + 500 * (i % 2), "L1", "L2", f"L3 {i % 2}", 1) for i in range(60)]
    items = spark.createDataFrame(rows, "item_id string, price double, category_l1 string, category_l2 string, "
                                        "category_l3 string, sale_status int")
    kinds = []
    find = rc.sim.candidate_ids
    monkeypatch.setattr(rc.sim, "candidate_ids", lambda targets, *args: kinds.append(targets.count()) or find(targets, *args))
    got = {(r.target_id, r.rank): r.item_id for r in rc.similar_items(items, None, 3).collect()}
    alike = {t: [f"{i:03d}" for i in range(t % 2, 60, 2) if i != t][:3] for t in range(60)}
    assert got == {(f"{t:03d}", k + 1): alike[t][k] for t in range(60) for k in range(3)}
    assert kinds == [2]


def test_price_upsell_scores_few_items_of_a_flat_catalog(spark, monkeypatch):
    rows = [(f"{i:03d}", 100.0 + 50 * (i % 2), "L1", "L2", "L3", 1) for i in range(200)]
    items = spark.createDataFrame(rows, "item_id string, price double, category_l1 string, category_l2 string, "
                                        "category_l3 string, sale_status int")
    scored = []
    ranking = rc.top_k
    monkeypatch.setattr(rc, "top_k", lambda df, *args: scored.append(df) or ranking(df, *args))
    got = rc.upsell_by_price(items, spark.createDataFrame([], "item_id string, purchase_count long")).collect()
    assert {(r.target_id, r.rank): r.item_id for r in got} == {
        (f"{t:03d}", k + 1): f"{2 * k + 1:03d}" for t in range(0, 200, 2) for k in range(10)}
    assert scored[-1].count() <= 10


def test_size_upsell_hand_case(spark):
    cols = ("id string, category string, category_l1 string, category_l2 string, category_l3 string, "
            "size_rank int, is_sized boolean, sale_status int, _pos int")
    products = spark.createDataFrame([
        ("T", "Tã", "Tã", "Tã dán", "Tã dán S", 2, True, 1, 0),
        ("S", "Tã", "Tã", "Tã dán", "Tã dán S", 1, True, 1, 1),
        ("XL", "Tã", "Tã", "Tã dán", "Tã dán S", 4, True, 1, 2),
        ("U", "Tã", "Tã", "Tã dán", "Tã dán S", None, True, 1, 3),
        ("O", "Khác", "Khác", "Tã dán", "Khác", None, False, 1, 4),
        ("D", "Tã", "Tã", "Khác", "Khác nữa", 3, True, 1, 5),
    ], cols)
    rules = spark.createDataFrame([("T", b, c) for b, c in [("S", 60), ("XL", 150), ("U", 20), ("O", 15), ("D", 500)]],
                                  "a string, b string, cnt long")
    targets = spark.createDataFrame([("T",)], "target_id string")
    got = {x.item_id: (x.score, x.upsale_score, x.size_diff) for x in rc.upsell_by_size(rules, products, targets).collect()}
    assert got == {"S": (60.0, None, -1), "XL": (50.0, 2 / 6, 2), "U": (20.0, None, None), "O": (15.0, 1.0, None)}
    larger = {x.item_id for x in rc.upsell_by_size(rules, products, targets, larger_only=True).collect()}
    assert larger == {"XL"}


def test_one_item_equals_its_slice_of_all_items(spark, sf001):
    from compare import rows_of

    target = "0510000000004"
    one = r.recommendations_cli_job(spark, sf001, item_ids=[target])
    every = r.recommendations_cli_job(spark, sf001).where(f"target_id = '{target}'")
    assert rows_of(one) == rows_of(every) and one.count() > 0
