"""Forecast queries against reference SQL and the hand-sized series of every branch."""

from __future__ import annotations

import pytest
from compare import assert_same

from cartograph.operators import forecast as fc
from cartograph.plans import forecast as f

CASES = [
    ("weekly_sales", f.WEEKLY_SALES_SQL),
    ("holdout_split", f.HOLDOUT_SPLIT_SQL),
    ("series_features", f.SERIES_FEATURES_SQL),
    ("forecast_job", f.FORECAST_SQL),
    ("forecast_errors", f.FORECAST_ERRORS_SQL),
    ("forecast_mae", f.FORECAST_MAE_SQL),
    ("forecast_locations", f.FORECAST_LOCATIONS_SQL),
    ("forecast_results_page", f.FORECAST_RESULTS_PAGE_SQL),
    ("interleave_by_location", f.INTERLEAVE_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(f, name)(spark, sf001), sf001, sql)


def test_odd_rows_match_reference_sql(spark, odd):
    assert_same(f.forecast_job(spark, odd), odd, f.FORECAST_SQL)
    assert_same(f.interleave_by_location(spark, odd), odd, f.INTERLEAVE_BY_LOCATION_SQL)


SERIES = {  # weeks 0-3 of training and the held-out week 4; None is a week without sales
    "s1": ([2, 4, 6, 8], 6), "s2": ([3, None, None, None], None), "s3": ([2, None, None, 4], None),
    "s4": ([None, 1, 2, 6], 5), "s5": ([20, 20, 1, 1], 1), "s6": ([None, None, None, 5], None),
    "s7": ([None, None, None, None], 9),
}


def _weekly(spark):
    rows = []
    for name, (weeks, last) in SERIES.items():
        rows += [("L", name, w, q) for w, q in enumerate(weeks) if q is not None]
        if last is not None:
            rows.append(("L", name, 4, last))
    return spark.createDataFrame(rows, "location string, item_id string, week long, qty long")


def test_hand_series(spark):
    weekly = _weekly(spark)
    assert fc.test_week(weekly) == 4
    split = fc.holdout_split(weekly, 4)
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    pred = {r.item_id: r.qty for r in fc.predict_demand(fc.series_features(train), train).collect()}
    assert pred == {"s1": 8, "s2": 3, "s3": 3, "s4": 5, "s5": 6, "s6": 4}
    mae = fc.mean_absolute_error(fc.forecast_errors(fc.predict_demand(fc.series_features(train), train), test))
    row = mae.collect()[0]
    assert row.n_series == 3 and abs(row.mae - 7 / 3) < 1e-12


def test_page_clamps_and_validates(spark):
    weekly = _weekly(spark)
    train = fc.holdout_split(weekly, 4).where("split = 'train'").drop("split")
    pred = fc.predict_demand(fc.series_features(train), train)
    page = fc.forecast_page(pred, page=9, page_size=4).collect()
    assert [r.page for r in page] == [2, 2] and [r.rank for r in page] == [5, 6]
    assert page[0].total_rows == 6 and page[0].total_pages == 2
    assert fc.forecast_page(pred, 1, 4, location="nowhere").count() == 0
    with pytest.raises(ValueError):
        fc.forecast_page(pred, 0, 4)
    with pytest.raises(ValueError):
        fc.forecast_page(pred, 1, 201)


def test_single_week_and_no_date_fail(spark):
    one = spark.createDataFrame([("L", "a", 0, 1)], "location string, item_id string, week long, qty long")
    with pytest.raises(fc.ForecastInputError):
        fc.test_week(one)
    with pytest.raises(fc.ForecastInputError):
        fc.test_week(one.limit(0))


def test_interleave_positions_are_a_permutation(spark, sf001):
    rows = f.interleave_by_location(spark, sf001).select("position").collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_pages_partition_the_ordered_predictions(spark, sf001):
    pred = f.predictions(spark, sf001)
    first = fc.forecast_page(pred, 1, 200, "1002").collect()
    pages = first[0].total_pages
    seen = []
    for page in range(1, pages + 1):
        rows = fc.forecast_page(pred, page, 200, "1002").collect()
        assert all(r.page == page for r in rows)
        seen += [(r.rank, r.location, r.item_id) for r in rows]
    ordered = sorted(((r.item_id or "None", r.location or "None", r.item_id, r.location)
                      for r in pred.where("location = '1002'").collect()), key=repr)
    assert [s[0] for s in seen] == list(range(1, len(ordered) + 1))
    assert [(s[2], s[1]) for s in seen] == [(o[2], o[3]) for o in ordered]


def test_pages_are_served_from_stored_predictions(spark, sf0001, tmp_path):
    stored = f.forecast_job(spark, sf0001, str(tmp_path))
    rows = [tuple(r)[1:4] for p in (1, 2) for r in
            f.forecast_results_page(spark, "/no/sales/here", p, 5, None, str(tmp_path)).orderBy("rank").collect()]
    assert rows == [tuple(r) for r in stored.orderBy(*fc.page_order(stored)).limit(10).collect()]
