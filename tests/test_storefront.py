"""Baskets, support, pairs, rules, products and popularity against reference SQL and hand cases."""

from __future__ import annotations

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from cartograph.functions import ratio_half_up
from cartograph.operators import baskets as bk
from cartograph.plans import storefront as sf


@pytest.mark.parametrize("name,sql", [
    ("baskets", sf.BASKETS_SQL),
    ("item_support", sf.ITEM_SUPPORT_SQL),
    ("item_pair_counts", sf.ITEM_PAIR_COUNTS_SQL),
    ("canonical_items", sf.CANONICAL_ITEMS_SQL),
    ("fbt_rules_job", sf.FBT_RULES_SQL),
    ("fbt_rules_distinct_items", sf.FBT_RULES_DISTINCT_ITEMS_SQL),
    ("popularity_job", sf.POPULARITY_SQL),
    ("popularity_from_rules", sf.POPULARITY_FROM_RULES_SQL),
    ("products_job", sf.PRODUCTS_SQL),
])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(sf, name)(spark, sf001), sf001, sql)


def test_odd_rows_match_reference_sql(spark, odd):
    assert_same(sf.item_pair_counts(spark, odd), odd, sf.ITEM_PAIR_COUNTS_SQL)
    assert_same(sf.fbt_rules_job(spark, odd), odd, sf.FBT_RULES_SQL)
    assert_same(sf.canonical_items(spark, odd), odd, sf.CANONICAL_ITEMS_SQL)


def _tx(spark, baskets):
    rows = []
    for i, items in enumerate(baskets):
        for item in items:
            rows.append((i, item, "2031-03-03 10:00:00"))
    return spark.createDataFrame(rows, "customer_id long, item_id string, ts string").selectExpr(
        "customer_id", "item_id", "cast(ts as timestamp_ntz) as updated_date")


def test_rules_hand_case(spark):
    tx = _tx(spark, [["A", "A", "B"], ["A", "B"], ["A"]])
    canon = spark.createDataFrame([("A", 1), ("B", 1)], "item_id string, sale_status int")
    got = {(r.a, r.b): (r.cnt, r.t_a, r.conf) for r in bk.fbt_rules(tx, canon, min_cnt=1).collect()}
    assert got == {("A", "B"): (3, 3, 1.0), ("A", "A"): (2, 3, 0.6667), ("B", "A"): (3, 2, 1.5)}
    canon_b_off = spark.createDataFrame([("A", 1), ("B", 0)], "item_id string, sale_status int")
    got = {(r.a, r.b) for r in bk.fbt_rules(tx, canon_b_off, min_cnt=1).collect()}
    assert got == {("A", "A"), ("B", "A")}


def test_pairs_are_symmetric_and_slicing_is_exact(spark, monkeypatch):
    big = [f"i{j}" for j in range(40)] * 2
    tx = _tx(spark, [["A", "B", "B"], big, ["C"], ["A", "A"]])
    plain = {(r.a, r.b): r.cnt for r in bk.item_pairs(bk.basket_items(tx)).collect()}
    monkeypatch.setattr(bk, "SLICE_ITEMS", 7)
    sliced = {(r.a, r.b): r.cnt for r in bk.item_pairs(bk.basket_items(tx)).collect()}
    assert plain == sliced
    assert all(plain[(b, a)] == c for (a, b), c in plain.items())
    assert plain[("A", "A")] == 2 and plain[("B", "B")] == 2 and plain[("A", "B")] == 2
    assert plain[("i0", "i1")] == 4 and plain[("i0", "i0")] == 2


def test_exact_ties_round_up(spark):
    got = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (3, 2)], "n long, d long").select(ratio_half_up(F.col("n"), F.col("d"), 4))
    assert [r[0] for r in got.collect()] == [0.0713, 0.3333, 0.6667, 1.5]


def test_null_keys_form_baskets(spark):
    rows = [(None, "A", None), (None, "B", None), (7, None, "2031-03-03 10:00:00"), (7, "A", "2031-03-03 10:00:00")]
    tx = spark.createDataFrame(rows, "customer_id long, item_id string, ts string").selectExpr(
        "customer_id", "item_id", "cast(ts as timestamp_ntz) as updated_date")
    got = sorted(((r.customer_id, r.n_lines, tuple(r.items)) for r in bk.build_baskets(tx).collect()), key=repr)
    assert got == sorted([(None, 2, ("A", "B")), ("7", 2, (None, "A"))], key=repr)


def test_approx_top_sellers_meet_the_error_bound(spark, sf001):
    from compare import duck_rows

    exact = dict(duck_rows(sf001, f"SELECT * FROM ({sf.POPULARITY_SQL}) WHERE item_id IS NOT NULL",
                           ["item_id", "purchase_count"]))
    n = duck_rows(sf001, "SELECT count(*) AS c FROM basket_lines", ["c"])[0][0]
    eps = 0.001
    got = {r.item_id: r.purchase_count for r in sf.popularity_topk_approx(spark, sf001).collect()}
    assert len(got) == min(100, len(exact)) and None not in got
    assert all(abs(c - exact[i]) <= eps * n for i, c in got.items())
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert all(i in got for i, c in exact.items() if c > hundredth + 2 * eps * n)


def test_forecast_summary_record(spark, sf001):
    from cartograph.plans import forecast as f

    row = f.forecast_meta_job(spark, sf001).collect()[0]
    mae = f.forecast_mae(spark, sf001).collect()[0].mae
    assert row.mae == round(mae + 1e-12, 4) or abs(row.mae - mae) < 5e-5
    assert row.total_rows == f.predictions(spark, sf001).count()
    assert (row.items_file, row.transactions_file) == ("catalog_items.parquet", "basket_lines.parquet")
    assert row.generated_at is not None


def test_nightly_refresh_writes_every_artifact(spark, sf0001):
    from cartograph.plans import forecast as f
    from cartograph.plans import graph as g
    from cartograph.plans.refresh import nightly_refresh

    got = {r.step: (r.order, r.rows) for r in nightly_refresh(spark, sf0001).collect()}
    assert [s for s, _ in sorted(got.items(), key=lambda x: x[1][0])] == \
        ["products", "popularity", "fbt_rules", "category_graph", "forecast"]
    assert got["fbt_rules"][1] == sf.rules(spark, sf0001).count()
    assert got["category_graph"][1] == g.lift_graph(spark, sf0001).count()
    assert got["forecast"][1] == f.predictions(spark, sf0001).count()


@pytest.mark.parametrize("slice_items", [2, 3, 100])
def test_each_pair_of_entries_is_made_once(spark, slice_items):
    lists = spark.createDataFrame([(1, [1, 2, 3, 4, 5, 6, 7]), (2, [8])], "k int, items array<int>")
    found = sorted(map(tuple, bk.entry_pairs(lists, "k", slice_items).collect()))
    assert found == [(x, y) for x in range(1, 8) for y in range(x, 8)] + [(8, 8)]


def test_rules_do_not_pair_baskets_again_for_each_reader(spark, sf001):
    assert not [f for f in sf.rules(spark, sf001).inputFiles() if "basket_lines" in f]
