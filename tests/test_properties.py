"""Randomised checks: pruned similarity and upsell equal a brute-force scoring in plain Python, and
pair counts obey their laws. Inputs are made up for the test with awkward values on purpose: null,
zero and negative prices, empty and missing categories, repeated prices and ids."""

from __future__ import annotations

import math
import random

import pytest

from cartograph.operators import baskets as bk
from cartograph.operators import recommend as rc

LEVELS = [None, "", "A", "B", "C"]


def _random_items(seed: int, n: int = 160):
    rnd = random.Random(seed)
    prices = [None, 0.0, -1.0] + [float(rnd.choice([10, 20, 50, 80, 100, 120, 150, 199, 200, 201, 400, 1000]))
                                  for _ in range(12)] + [rnd.uniform(1, 2000) for _ in range(30)]
    rows = []
    for i in range(n):
        l1 = rnd.choice(LEVELS)
        rows.append((f"{i:05d}", rnd.choice(prices), l1, rnd.choice(LEVELS), rnd.choice(LEVELS + ["D"]),
                     rnd.choice([0, 1, 1, 1])))
    return rows


SCHEMA = "item_id string, price double, category_l1 string, category_l2 string, category_l3 string, sale_status int"


def _band(p_diff):
    if p_diff is None:
        return 0
    return 5 if p_diff <= 0.2 else 3 if p_diff <= 0.5 else 2 if p_diff <= 1.0 else 0


def brute_similar(rows, k=15):
    out = {}
    for t in rows:
        tid, tp, t1, t2, t3, _ = t
        scored = []
        for c in rows:
            cid, p, c1, c2, c3, status = c
            if status != 1 or cid == tid:
                continue
            tier = 10 if c3 is not None and c3 == t3 else 7 if c2 is not None and c2 == t2 else \
                5 if c1 is not None and c1 == t1 else 0
            p_diff = None if p is None or tp is None or tp == 0 else abs(p - tp) / tp
            pts = tier + _band(p_diff)
            if pts > 0:
                scored.append((-pts, cid))
        for rank, (neg, cid) in enumerate(sorted(scored)[:k], start=1):
            out[(tid, rank)] = (cid, -neg)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_similar_items_equals_brute_force(spark, seed):
    rows = _random_items(seed)
    items = spark.createDataFrame(rows, SCHEMA)
    got = {(r.target_id, r.rank): (r.item_id, round(r.similarity_score * 15)) for r in
           rc.similar_items(items).collect()}
    assert got == brute_similar(rows)


def brute_products(rows, targets, k=10):
    out = {}
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    for tid in targets:
        if tid not in first:
            continue
        _, tp, t1, t2, t3, _ = first[tid]
        best = {}
        for cid, p, c1, c2, c3, status in rows:
            if status != 1 or cid == tid:
                continue
            def lvl(v, cat):
                return v if v != "" else cat
            tl1, cl1 = lvl(t1 or "", "Unknown" if t1 is None else t1), lvl(c1 or "", "Unknown" if c1 is None else c1)
            tier = 10 if (c3 or "") != "" and (c3 or "") == (t3 or "") else \
                7 if (c2 or "") != "" and (c2 or "") == (t2 or "") else 5 if cl1 != "" and cl1 == tl1 else 0
            p_diff = abs(p - tp) / tp if (p or 0) > 0 and (tp or 0) > 0 else 1e9
            pts = tier + _band(p_diff)
            if pts > 0:
                best[cid] = max(best.get(cid, 0), pts)
        ranked = sorted((-pts, cid) for cid, pts in best.items())[:k]
        for rank, (neg, cid) in enumerate(ranked, start=1):
            out[(tid, rank)] = (cid, -neg)
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_similar_products_equals_brute_force(spark, seed):
    from pyspark.sql import functions as F

    from cartograph.operators.catalog import build_products

    rows = _random_items(seed)
    rows += [(r[0], float((r[1] or 0) + 5), r[2], r[3], r[4], 1) for r in rows[:20]]  # repeated ids, other rows
    items = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SCHEMA + ", pos int") \
        .withColumn("category", F.lit("x"))
    products = build_products(items, passthrough=["pos"]).withColumnRenamed("pos", "_pos")
    targets = spark.createDataFrame([(r[0],) for r in rows[::3]] + [("missing",)], "target_id string").distinct()
    got = {(r.target_id, r.rank): (r.item_id, round(r.score * 15)) for r in
           rc.similar_products(products, targets).collect()}
    want = brute_products(rows, {r[0] for r in rows[::3]} | {"missing"})
    assert got == want


def brute_upsell(rows, pops, k=10):
    out = {}
    for tid, tp, t1, t2, t3, ts in rows:
        if ts != 1 or tp is None or tp <= 0:
            continue
        scored = []
        for cid, p, c1, c2, c3, status in rows:
            if status != 1 or p is None or not (tp < p <= 2 * tp):
                continue
            cat = 1.0 if c3 is not None and c3 == t3 else 0.7 if c2 is not None and c2 == t2 else \
                0.5 if c1 is not None and c1 == t1 else 0.0
            score = 0.5 * cat + 0.3 * ((p - tp) / tp) + 0.2 * math.log1p(pops.get(cid, 0))
            scored.append((-score, cid))
        for rank, (neg, cid) in enumerate(sorted(scored)[:k], start=1):
            out[(tid, rank)] = cid
    return out


@pytest.mark.parametrize("seed", [6, 7])
def test_upsell_by_price_equals_brute_force(spark, seed):
    rows = _random_items(seed, 200)
    rnd = random.Random(seed)
    pops = {r[0]: rnd.choice([0, 1, 5, 50, 51, 500, 5000, 100000]) for r in rows if rnd.random() < 0.8}
    items = spark.createDataFrame(rows, SCHEMA)
    pop = spark.createDataFrame(list(pops.items()), "item_id string, purchase_count long")
    got = {(r.target_id, r.rank): r.item_id for r in rc.upsell_by_price(items, pop).collect()}
    assert got == brute_upsell(rows, pops)


def test_pair_laws_on_random_baskets(spark):
    rnd = random.Random(11)
    rows = []
    for b in range(300):
        cust = rnd.choice([None, 1, 2, 3, 1000001])
        ts = rnd.choice([None, "2031-03-03 10:00:00", "2031-03-04 11:00:00", f"2031-03-05 12:00:{b % 60:02d}"])
        for _ in range(rnd.randint(1, 6)):
            rows.append((cust, rnd.choice([None, "a", "b", "c", "d", "e"]), ts))
    tx = spark.createDataFrame(rows, "customer_id long, item_id string, ts string").selectExpr(
        "customer_id", "item_id", "cast(ts as timestamp_ntz) as updated_date")
    longf = bk.basket_items(tx)
    pairs = {(r.a, r.b): r.cnt for r in bk.item_pairs(longf).collect()}
    assert all(pairs[(b, a)] == c for (a, b), c in pairs.items())
    per_basket = {}
    for cust, item, ts in rows:
        per_basket.setdefault((cust, ts), []).append(item)
    expect = {}
    for items in per_basket.values():
        if len(items) < 2:
            continue
        counts = {}
        for it in items:
            counts[it] = counts.get(it, 0) + 1
        for a, ma in counts.items():
            total = sum(mb for b, mb in counts.items() if b != a) + (ma - 1)
            expect[a] = expect.get(a, 0) + ma * total
    got = {}
    for (a, _b), c in pairs.items():
        got[a] = got.get(a, 0) + c
    assert got == {a: v for a, v in expect.items() if v > 0}


def test_search_replay_equals_brute_force(spark):
    from cartograph.operators.search import search_matches

    rnd = random.Random(21)
    alphabet = list("aăâbcdđeêghiklmnoôơpqrstuưvxyAĂĐÊÔƠƯ ") + ["ã", "ữ", "ầ", "😀", "Tã"]

    def text(lo, hi):
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(lo, hi)))

    products = [(f"05100{rnd.randint(0, 99):02d}", text(0, 30) if rnd.random() > 0.05 else None,
                 rnd.choice(["Tã", "Sữa", "", None]), rnd.choice([0, 1, 1])) for _ in range(120)]
    names = [p[1] for p in products if p[1]]
    searches = []
    for i in range(400):  # search texts made up for the test
        kind = rnd.random()
        if kind < 0.4 and names:
            name = rnd.choice(names)
            a = rnd.randint(0, len(name))
            q = name[a:a + rnd.randint(1, 6)]
            q = q.upper() if rnd.random() < 0.3 else q
        elif kind < 0.55:
            q = rnd.choice(["", "   ", None, "05100", "0510012", "😀"])
        elif kind < 0.6:
            q = text(300, 900)
        else:
            q = text(1, 4)
        searches.append((i, q))
    prod_df = spark.createDataFrame(products, "id string, name string, category string, sale_status int")
    search_df = spark.createDataFrame(searches, "search_id long, query_text string")
    got = {r.search_id: r.matches for r in search_matches(search_df, prod_df).collect()}
    active = [p for p in products if p[3] == 1]
    want = {}
    for sid, q in searches:
        if q is None or not q.strip():
            want[sid] = len(active)
            continue
        low = q.lower()
        want[sid] = sum(1 for pid, name, cat, _ in active
                        if (name is not None and low in name.lower()) or (cat is not None and low in cat.lower())
                        or q in pid)
    assert got == want


def test_cart_replay_equals_sequential_replay(spark):
    from cartograph.operators.carts import cart_lines

    rnd = random.Random(31)
    events = []
    for c in range(40):
        seq = 0
        for _ in range(rnd.randint(1, 25)):
            seq += rnd.randint(1, 3)
            action = rnd.choice(["add", "ADD", " add", "remove", "Remove ", "clear", None, "add"])
            item = rnd.choice(["a", "b", "c", None])
            events.append((f"cart{c:02d}", seq, item, action))
            if rnd.random() < 0.2:
                events.append((f"cart{c:02d}", seq, item, action))  # a client retry of the same event
    rnd.shuffle(events)
    df = spark.createDataFrame(events, "cart_id string, seq long, item_id string, action string")
    got = {(r.cart_id, r.item_id): r.units for r in cart_lines(df).collect()}
    want = {}
    for cart in {e[0] for e in events}:
        lines = {}
        for _, seq, item, action in sorted({e for e in events if e[0] == cart}, key=lambda e: e[1]):
            act = (action or "").strip().lower()
            if item is None:
                continue
            if act == "add":
                lines[item] = lines.get(item, 0) + 1
            elif act == "remove":
                lines.pop(item, None)
        for item, units in lines.items():
            want[(cart, item)] = units
    assert got == want
