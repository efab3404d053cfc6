"""Forecast jobs: weekly sales, backtest split, features, predictions, errors and serving queries."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.operators import demand as dm
from cartograph.operators import forecast as fc
from cartograph.plans import inputs
from cartograph.session import ensure_checkpoint_dir, work_dir
from cartograph.sources import read_latest, read_table, write_records, write_table
from cartograph.sources.tables import latest_file

LINE_COLUMNS = ("location", "item_id", "updated_date")


@dataclass
class Backtest:
    weekly: DataFrame
    last_week: int
    train: DataFrame
    test: DataFrame
    predictions: DataFrame


def backtest(spark: SparkSession, lines: DataFrame) -> Backtest:
    """Weekly sales are checkpointed once (bounded by series × weeks), validated, then split and fit."""
    ensure_checkpoint_dir(spark)
    weekly = fc.weekly_sales(lines).checkpoint()
    last = fc.test_week(weekly)
    split = fc.holdout_split(weekly, last)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return Backtest(weekly, last, train, test, fc.predict_demand(fc.series_features(train), train))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, inputs.table_path(folder, "basket_lines"), LINE_COLUMNS)


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units per store, item and 7-day bucket from the first sales date."""
    return fc.weekly_sales(_lines(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales labelled 'train' or 'test' (the last week)."""
    bt = backtest(spark, _lines(spark, folder))
    return fc.holdout_split(bt.weekly, bt.last_week)


def series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recent average, overall average and trend per training series."""
    return fc.series_features(backtest(spark, _lines(spark, folder)).train)


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted units of the held-out week per store and item (not written)."""
    return backtest(spark, _lines(spark, folder)).predictions


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute error of each series present in both predictions and the test week."""
    bt = backtest(spark, _lines(spark, folder))
    return fc.forecast_errors(bt.predictions, bt.test)


def forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the backtest and the number of series."""
    return fc.mean_absolute_error(forecast_errors(spark, folder))


def forecast_results_page(spark: SparkSession, folder: str, page: int = 3, page_size: int = 20,
                          location: str | None = "1001", stored: str | None = None) -> DataFrame:
    """One page of stored predictions for a store, with totals.

    ``stored`` is the output folder of an earlier ``forecast_job``; all pages can be served from it without reading any
    sales. Without it the forecast runs and is stored first.
    """
    found = read_table(spark, f"{stored.rstrip('/')}/predictions", (*fc.SERIES, "qty")) if stored else forecast_job(spark, folder)
    return fc.forecast_page(found, page, page_size, location)


def forecast_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store codes with predictions."""
    return fc.forecast_locations(predictions(spark, folder))


def interleave_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions in round-robin order over stores."""
    return fc.interleave_by_location(predictions(spark, folder))


def forecast_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                 items_pattern: str = "catalog_items*.parquet",
                 transactions_pattern: str = "basket_lines*.parquet") -> DataFrame:
    """Forecast from the newest item and transaction snapshots of ``folder``.

    Stores predictions as Parquet ordered by item_id, location (for paging) and the backtest MAE as a
    JSON record; returns the stored predictions.
    """
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, "forecast")
    read_latest(spark, folder, items_pattern, ("item_id",))
    lines = read_latest(spark, folder, transactions_pattern, LINE_COLUMNS)
    bt = backtest(spark, lines)
    ordered = bt.predictions.orderBy(*fc.page_order(bt.predictions))
    write_table(ordered, f"{base}/predictions")
    stored = read_table(spark, f"{base}/predictions")
    write_records(fc.mean_absolute_error(fc.forecast_errors(stored, bt.test)), f"{base}/backtest")
    return stored


def forecast_meta_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                      items_pattern: str = "catalog_items*.parquet",
                      transactions_pattern: str = "basket_lines*.parquet") -> DataFrame:
    """Run the forecast offline and write one summary record (MAE, row count, inputs, run time)."""
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, "forecast_meta")
    items_path = latest_file(spark, folder, items_pattern)
    tx_path = latest_file(spark, folder, transactions_pattern)
    bt = backtest(spark, read_table(spark, tx_path, LINE_COLUMNS))
    summary = fc.forecast_summary(bt.predictions, fc.forecast_errors(bt.predictions, bt.test),
                                  os.path.basename(items_path), os.path.basename(tx_path))
    write_records(summary, f"{base}/summary")
    return spark.read.json(f"{base}/summary").select(
        "mae", F.col("total_rows").cast("long"), "items_file", "transactions_file",
        F.col("generated_at").cast("timestamp").alias("generated_at"))


def demand_model_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Learned demand of every store and item in the last week, weeks without sales included.

    Writes the expected units as a table and, as a JSON record, the backtest's log error beside that of the fixed-weight
    forecast over the same series. Fails when there is no valid date or only one week.
    """
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, "demand")
    bt = backtest(spark, _lines(spark, folder))
    write_table(dm.learned_demand(bt.train, bt.last_week), f"{base}/expected")
    stored = read_table(spark, f"{base}/expected")
    errors = spark.range(1).select(dm.log_error(stored, bt.test, "expected_qty").alias("learned"),
                                   dm.log_error(bt.predictions, bt.test, "qty").alias("fixed_weights"))
    write_records(errors, f"{base}/backtest")
    return stored


# Reference SQL (DuckDB dialect) for the forecast queries.

_FORECAST_CTE = """
l AS (SELECT location, item_id, CAST(updated_date AS DATE) AS day FROM basket_lines WHERE updated_date IS NOT NULL),
weekly AS (SELECT location, item_id, CAST((day - (SELECT min(day) FROM l)) // 7 AS BIGINT) AS week,
                  CAST(count(*) AS BIGINT) AS qty
           FROM l GROUP BY 1, 2, 3),
split AS (SELECT *, CASE WHEN week = (SELECT max(week) FROM weekly) THEN 'test' ELSE 'train' END AS split FROM weekly),
train AS (SELECT location, item_id, week, qty FROM split WHERE split = 'train'),
test AS (SELECT location, item_id, week, qty FROM split WHERE split = 'test'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY location, item_id ORDER BY week DESC) AS r FROM train),
feats AS (SELECT location, item_id, CAST(count(*) AS BIGINT) AS n_weeks,
                 avg(CASE WHEN r <= 2 THEN qty END) AS ma2, avg(qty) AS avg_all,
                 avg(CASE WHEN r IN (3, 4) THEN qty END) AS m34
          FROM numbered GROUP BY 1, 2),
features AS (SELECT location, item_id, n_weeks, ma2, avg_all, coalesce(ma2 - m34, 0.0) AS trend FROM feats),
pred AS (SELECT location, item_id,
                CAST(round_even(CASE WHEN b < 0 THEN (SELECT avg(qty) FROM train) ELSE b END, 0) AS INTEGER) AS qty
         FROM (SELECT *, CAST(0.6 AS DOUBLE) * ma2 + CAST(0.3 AS DOUBLE) * avg_all + CAST(0.5 AS DOUBLE) * trend AS b
               FROM features)),
errors AS (SELECT p.location, p.item_id, p.qty, t.qty AS actual_qty, CAST(abs(p.qty - t.qty) AS BIGINT) AS abs_error
           FROM pred p JOIN test t ON p.location = t.location AND p.item_id = t.item_id)
"""

WEEKLY_SALES_SQL = "WITH " + _FORECAST_CTE + " SELECT * FROM weekly"
HOLDOUT_SPLIT_SQL = "WITH " + _FORECAST_CTE + " SELECT * FROM split"
SERIES_FEATURES_SQL = "WITH " + _FORECAST_CTE + " SELECT * FROM features"
FORECAST_SQL = "WITH " + _FORECAST_CTE + " SELECT * FROM pred"
FORECAST_ERRORS_SQL = "WITH " + _FORECAST_CTE + " SELECT * FROM errors"
FORECAST_MAE_SQL = "WITH " + _FORECAST_CTE + """
SELECT coalesce(avg(abs_error), 0.0) AS mae, CAST(count(*) AS BIGINT) AS n_series FROM errors"""
FORECAST_LOCATIONS_SQL = "WITH " + _FORECAST_CTE + " SELECT DISTINCT coalesce(location, 'None') AS location FROM pred"
FORECAST_RESULTS_PAGE_SQL = "WITH " + _FORECAST_CTE + """,
filt AS (SELECT * FROM pred WHERE location = '1001'),
tot AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(ceil(count(*) / 20) AS BIGINT) AS pages FROM filt),
ranked AS (SELECT *, row_number() OVER (ORDER BY coalesce(item_id, 'None'), coalesce(location, 'None')) AS rk FROM filt)
SELECT CAST(rk AS BIGINT) AS rank, location, item_id, qty, n AS total_rows, pages AS total_pages,
       CAST(least(3, pages) AS INTEGER) AS page
FROM ranked, tot WHERE rk > (least(3, pages) - 1) * 20 AND rk <= least(3, pages) * 20"""
INTERLEAVE_BY_LOCATION_SQL = "WITH " + _FORECAST_CTE + """,
turned AS (SELECT *, coalesce(location, 'null') AS loc,
                  row_number() OVER (PARTITION BY coalesce(location, 'null')
                                     ORDER BY qty DESC, coalesce(item_id, 'null') ASC) AS turn FROM pred)
SELECT CAST(row_number() OVER (ORDER BY turn, loc) AS BIGINT) AS position, location, item_id, qty,
       CAST(turn AS BIGINT) AS turn
FROM turned"""
