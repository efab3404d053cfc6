"""Cleaning, bundles, learned demand, customer mailings and recommender comparisons."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from collections import Counter

import pytest

from compare import assert_same, duck_rows, rows_of
from cartograph.functions import rank_score
from cartograph.operators import changes, cleaning, evaluation as ev, forecast as fc
from cartograph.operators.bundles import frequent_bundles, linked_items
from cartograph.operators.carts import abandoned_carts
from cartograph.operators.reports import sales_report
from cartograph.plans import catalog, forecast, sales

LINES = "customer_id bigint, item_id string, updated_date timestamp_ntz, location string"


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2031, 3, day, hour)


def test_cleaning_repairs_ids_by_their_only_twin(spark):
    known = spark.createDataFrame([("0012",), ("0012",), ("07",), ("7",), ("",), (None,), (" 5",)], "item_id string")
    cases = [("0012", "0012", None), (" 12 ", "0012", None), ("012", "0012", None), ("007", "007", "unknown item"), ("7 ", "7", None),
             ("", "", "missing item"), ("  ", "", "missing item"), (None, None, "missing item"), ("9", "9", "unknown item"),
             (" 5", " 5", None), ("5", "5", "unknown item")]
    lines = spark.createDataFrame([(k, c[0], at(3), " 1001 ") for k, c in enumerate(cases)] + [(99, None, None, None)], LINES)
    once = cleaning.clean_lines(lines, known)
    found = {r.customer_id: (r.item_id, r.location, r.problem) for r in once.collect()}
    assert found == {k: (c[1], "1001", c[2]) for k, c in enumerate(cases)} | {99: (None, None, "missing date")}
    twice = cleaning.clean_lines(once.where("problem IS NULL").drop("problem"), known)
    assert rows_of(twice) == rows_of(once.where("problem IS NULL"))


def test_clean_and_quarantined_lines_are_separate_tables(spark, sf0001, tmp_path):
    total = sales.clean_sales_lines_job(spark, sf0001, str(tmp_path)).count()
    clean = spark.read.parquet(f"{tmp_path}/sales_lines/set=clean")
    aside = spark.read.parquet(f"{tmp_path}/sales_lines/set=quarantine")
    assert clean.where("problem IS NOT NULL").count() == 0 and aside.where("problem IS NULL").count() == 0
    assert clean.count() + aside.count() == total


def test_bundles_equal_a_count_of_all_subsets(spark):
    baskets = [("a", "b", "c", "d")] * 4 + [("a", "b", "c")] * 2 + [("a", "b", "x")] * 5 + [("a",)] * 3 + [("c", "d", "e")] * 3
    rows = [(k, i, at(3), None) for k, basket in enumerate(baskets) for i in (*basket, basket[0])]
    rows += [(None, i, at(4), None) for i in "abc"] + [(1, i, None, None) for i in "abc"] + [(50, None, at(5), None)]
    on_sale = spark.createDataFrame([(i,) for i in "abcde"], "item_id string")
    counts = Counter(s for b in baskets for n in (3, 4) for s in combinations(sorted(set(b)), n) if "x" not in s)
    for least in (3, 4, 5, 100):
        found = frequent_bundles(spark.createDataFrame(rows, LINES), on_sale, min_baskets=least).collect()
        assert {tuple(r["items"]): r["n_baskets"] for r in found} == {s: n for s, n in counts.items() if n >= least}
        assert all(r["n_items"] == len(r["items"]) for r in found)


def test_bundles_of_three_equal_sql(spark, sf001):
    found = sales.product_bundles_job(spark, sf001)
    assert_same(found.where("n_items = 3"), sf001, sales.BUNDLES_OF_THREE_SQL)


def test_learned_demand_beats_fixed_weights(spark, sf001, tmp_path):
    found = forecast.demand_model_job(spark, sf001, str(tmp_path))
    series = duck_rows(sf001, forecast.FORECAST_SQL, ["location", "item_id"])
    assert rows_of(found, ["location", "item_id"]) == series
    assert found.where("expected_qty IS NULL OR expected_qty < 0 OR isnan(expected_qty)").count() == 0
    errors = spark.read.json(f"{tmp_path}/backtest").first()
    assert 0 < errors.learned <= 0.6 * errors.fixed_weights


def test_demand_keeps_series_with_null_keys_and_single_weeks(spark):
    from cartograph.operators.demand import learned_demand

    weekly = [(s, i, w, 1 + (w + len(i or "")) % 3) for s in ("1", "2", None) for i in ("a", "bb", None) for w in range(4)]
    train = spark.createDataFrame(weekly, "location string, item_id string, week bigint, qty bigint")
    assert learned_demand(train, 4).count() == 9
    one = spark.createDataFrame([("1", "a", 0, 3)], train.schema)
    assert [tuple(r) for r in learned_demand(one, 1).collect()] == [("1", "a", 3.0)]


def test_last_week_is_split_off(spark):
    lines = spark.createDataFrame([(1, "a", at(d), "1") for d in (1, 7, 8, 14, 15, 16)] + [(1, "a", None, "1")], LINES)
    train, test = fc.split_last_week(lines)
    assert (train.count(), test.count()) == (4, 2)
    with pytest.raises(fc.ForecastInputError):
        fc.split_last_week(lines.where("updated_date < '2031-03-08'"))
    with pytest.raises(fc.ForecastInputError):
        fc.split_last_week(lines.where("updated_date IS NULL"))


def test_abandoned_carts_need_a_later_purchase(spark):
    events = spark.createDataFrame([
        ("c1", 1, "a", "add", None, at(3)), ("c1", 2, "b", "add", 7, at(3)), ("c1", 2, "b", "add", 7, at(3)),
        ("c2", 1, "a", "add", None, at(3)), ("c3", 1, "a", "add", 7, at(4)), ("c4", 1, "a", "add", 7, at(2)), ("c4", 2, "a", "remove", 7, at(2))],
        "cart_id string, seq bigint, item_id string, action string, customer_id bigint, event_ts timestamp_ntz")
    tx = spark.createDataFrame([(7, "a", at(3, 10), None), (7, "b", at(2), None)], LINES)
    prices = spark.createDataFrame([("a", 2.0), ("b", None)], "item_id string, price double")
    found = {r.cart_id: tuple(r)[1:] for r in abandoned_carts(events, tx, prices).collect()}
    assert found == {"c1": (7, at(3), 1, 1, 0.0), "c2": (None, at(3), 1, 1, 2.0), "c3": (7, at(4), 1, 1, 2.0)}


def test_changed_rows_compare_nulls_and_exact_text(spark):
    old = spark.createDataFrame([("a", "1", 1), ("b", None, 1), ("c", "x", None), ("d", "x", 1)], "k string, v string, n int")
    new = spark.createDataFrame([("a", "1", 1), ("b", None, 2), ("c", "X", 3), ("e", "x", 1)], "k string, v string, n int")
    found = {r.k: (r.change, r.changed_columns) for r in changes.changed_rows(old, new, "k").collect()}
    assert found == {"b": ("changed", ["n"]), "c": ("changed", ["n", "v"]), "d": ("removed", []), "e": ("added", [])}


def test_two_newest_exports_are_needed(spark, tmp_path):
    from cartograph.sources import MissingInputError

    spark.range(1).write.parquet(f"{tmp_path}/catalog_items-1")
    with pytest.raises(MissingInputError, match="catalog_items"):
        catalog.catalog_changes(spark, str(tmp_path))


def test_backtest_equals_a_loop_over_baskets(spark):
    baskets = {(1, at(3)): "abc", (2, at(3)): "ab", (3, at(4)): "d", (4, at(5)): "cd"}
    rows = [(c, i, t, None) for (c, t), items in baskets.items() for i in items + items[0]] + [(None, "a", at(3), None), (5, None, at(3), None)]
    lists = {("x", "a"): "ac", ("x", "b"): "d", ("x", "c"): "c", ("y", "d"): "c"}
    recommended = spark.createDataFrame([(m, a, b) for (m, a), items in lists.items() for b in items], "method string, target_id string, item_id string")
    found = {r.method: tuple(r)[1:4] for r in ev.basket_hits(spark.createDataFrame(rows, LINES), recommended, ["a"], ["x", "y"]).collect()}
    cases = [(i, items) for items in baskets.values() if len(items) > 1 for i in items]
    want = {}
    for m in ("x", "y", "popular"):
        named = [(set("a" if m == "popular" else lists.get((m, i), "")) - {i}, items) for i, items in cases]
        want[m] = (len(cases), sum(bool(n) for n, _ in named), sum(bool(n & set(items)) for n, items in named))
    assert found == want


def test_rank_scores_equal_plain_counts(spark):
    for values in ([], [3], [2, 2, 2], [1] * 50 + [7, 9], [k * k % 37 for k in range(200)]):
        table = spark.createDataFrame([(v,) for v in values], "v int")
        found = table.select("v", rank_score(table, "v").alias("score")).collect()
        assert Counter(map(tuple, found)) == Counter((v, 1 + 5 * sum(o < v for o in values) // len(values)) for v in values)


def test_items_without_common_pairs_leave_their_baskets(spark):
    held = [(k, i) for k, items in enumerate(["abcx", "abcy", "abz", "xyz"]) for i in items]
    found = linked_items(spark.createDataFrame(held, "basket int, item_id string"), 2, 2)
    assert sorted(map(tuple, found.collect())) == [(k, i) for k in (0, 1) for i in "abc"]


def test_report_counts_each_basket_and_customer_once(spark):
    rng = random.Random(8)
    items = {"i1": ("A", "x", "p"), "i2": ("A", "x", "q"), "i3": ("A", "y", "p"), "i4": ("B", "x", "p")}
    catalog = spark.createDataFrame([(i, 2.0, *c) for i, c in items.items()],
                                    "item_id string, price double, category_l1 string, category_l2 string, category_l3 string")
    # Made up for the test. Customer 1 stands for everyone without a number, so it has most lines.
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(list(items)), at(rng.randrange(1, 9)), rng.choice("st")) for _ in range(300)]
    lines = spark.createDataFrame(rows, LINES)
    groups = {}
    for customer, item, time, store in rows:
        for place in (None, store):
            for depth in range(4):
                names = [c.lower() for c in items[item][:depth]] + [None] * (3 - depth)
                groups.setdefault((place, depth, *names), []).append((customer, time))
    report = sales_report(lines, catalog)
    assert {tuple(r) for r in report.collect()} == {
        (*key, len(g), 2.0 * len(g), len(set(g)), len({c for c, _ in g} - {None})) for key, g in groups.items()}
    # Lines must not be copied for each subtotal.
    assert "Expand" not in report._jdf.queryExecution().toString()
