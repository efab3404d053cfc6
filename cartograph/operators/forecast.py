"""Weekly demand forecast per (location, item) with a last-week backtest.

Weeks are 7-day buckets counted from the first sales date (not calendar weeks). A series' features
use only its observed weeks, numbered from the newest, so weeks without sales are skipped rather than
counted as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("location", "item_id")


class ForecastInputError(ValueError):
    """The sales lines cannot be split into training weeks and a test week."""


def week_of(day: Column, origin: Column) -> Column:
    """floor((day − origin) / 7 days) as a long."""
    return F.floor(F.datediff(day, origin) / F.lit(7)).cast("long")


def first_sales_date(tx: DataFrame) -> Column:
    """The earliest sales date as a scalar subquery column."""
    return tx.select(F.min(F.to_date("updated_date"))).scalar()


def weekly_sales(tx: DataFrame, origin: Column | dt.date | str | None = None) -> DataFrame:
    """Units per (location, item_id, week): every line with a date is one unit, repeats included.

    ``origin`` defaults to the earliest sales date, evaluated once as a scalar subquery. The grouping
    is a hash aggregation with map-side partial counts, so hot stores and items are combined before
    the shuffle.
    """
    lines = tx.where(F.col("updated_date").isNotNull())
    if origin is None:
        origin_col = first_sales_date(lines)
    elif isinstance(origin, Column):
        origin_col = origin
    else:
        origin_col = F.lit(origin).cast("date")
    return (lines.groupBy(F.col("location").cast("string").alias("location"),
                          F.col("item_id").cast("string").alias("item_id"),
                          week_of(F.to_date("updated_date"), origin_col).alias("week"))
            .agg(F.count(F.lit(1)).alias("qty")))


def test_week(weekly: DataFrame) -> int:
    """The last week present; fails when there is no dated line or only one week.

    Runs one small aggregation; call it on a checkpointed weekly table.
    """
    row = weekly.agg(F.max("week").alias("last"), F.countDistinct("week").alias("weeks")).first()
    if row is None or row["last"] is None:
        raise ForecastInputError("no sales line has a valid updated_date")
    if row["weeks"] < 2:
        raise ForecastInputError("sales cover a single week; a backtest needs at least two")
    return int(row["last"])


def holdout_split(weekly: DataFrame, last_week: int) -> DataFrame:
    """Label each weekly row 'test' (the last week) or 'train'."""
    return weekly.withColumn("split", F.when(F.col("week") == last_week, "test").otherwise("train"))


def split_last_week(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated sales lines of the weeks before the last one, and those of the last week.

    Fails when there is no dated line or only one week.
    """
    day = F.to_date("updated_date")
    first, last = lines.agg(F.min(day), F.max(day)).first()
    if first is None:
        raise ForecastInputError("no sales line has a valid updated_date")
    start = first + dt.timedelta((last - first).days // 7 * 7)
    if start == first:
        raise ForecastInputError("sales cover a single week; a backtest needs at least two")
    return lines.where(day < F.lit(start)), lines.where(day >= F.lit(start))


def series_features(train: DataFrame) -> DataFrame:
    """Per series: n_weeks, ma2 (mean of the two newest observed weeks), avg_all and trend
    (ma2 minus the mean of the 3rd and 4th newest, 0 when there is no 3rd week).

    The window and the aggregation share one partitioning by series; a series has at most one row per
    week, so no group grows with the data volume.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.col("week").desc())
    numbered = train.withColumn("_r", F.row_number().over(w))
    qty = F.col("qty").cast("double")
    feats = numbered.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg(F.when(F.col("_r") <= 2, qty)).alias("ma2"),
        F.avg(qty).alias("avg_all"),
        F.avg(F.when(F.col("_r").isin(3, 4), qty)).alias("_m34"),
    )
    return feats.select(*SERIES, "n_weeks", "ma2", "avg_all",
                        F.coalesce(F.col("ma2") - F.col("_m34"), F.lit(0.0)).alias("trend"))


def predict_demand(features: DataFrame, train: DataFrame) -> DataFrame:
    """qty = round-half-even(0.6·ma2 + 0.3·avg_all + 0.5·trend); a negative blend becomes the mean
    weekly qty of all training rows (a scalar subquery)."""
    global_mean = train.select(F.avg(F.col("qty").cast("double"))).scalar()
    blend = F.lit(0.6) * F.col("ma2") + F.lit(0.3) * F.col("avg_all") + F.lit(0.5) * F.col("trend")
    pred = F.when(blend < 0, global_mean).otherwise(blend)
    return features.select(*SERIES, F.bround(pred, 0).cast("int").alias("qty"))


def forecast_errors(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Absolute error for each series present in both; null keys never match."""
    actual = test.select(*SERIES, F.col("qty").cast("long").alias("actual_qty"))
    joined = predictions.join(actual, list(SERIES))
    return joined.select(*SERIES, "qty", "actual_qty",
                         F.abs(F.col("qty").cast("long") - F.col("actual_qty")).alias("abs_error"))


def mean_absolute_error(errors: DataFrame) -> DataFrame:
    """One row: the mean error (0.0 when no series matched) and the number of series."""
    return errors.agg(F.coalesce(F.avg(F.col("abs_error").cast("double")), F.lit(0.0)).alias("mae"),
                      F.count(F.lit(1)).alias("n_series"))


def forecast_locations(predictions: DataFrame) -> DataFrame:
    """Distinct store codes with predictions, null shown as 'None', in code-point order."""
    return (predictions.select(F.coalesce(F.col("location"), F.lit("None")).alias("location")).distinct()
            .orderBy("location"))


def page_order(df: DataFrame) -> list[Column]:
    """Paging order: item_id, then location, as text with null written 'None'."""
    return [F.coalesce(F.col("item_id"), F.lit("None")).asc(), F.coalesce(F.col("location"), F.lit("None")).asc(),
            F.col("item_id").asc_nulls_first(), F.col("location").asc_nulls_first()]


MAX_PAGE_SIZE = 200


def forecast_page(predictions: DataFrame, page: int = 1, page_size: int = 20,
                  location: str | None = None) -> DataFrame:
    """One page of predictions with rank, total_rows, total_pages and the served page.

    The page is clamped to the last one; no match gives no rows. The filtered count is one small
    aggregation; the page itself is a bounded top-(offset + page_size) selection, never a full sort
    into one task.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")
    rows = predictions if location is None else predictions.where(F.col("location") == location)
    total = rows.count()
    pages = -(-total // page_size)
    served = min(page, pages)
    if total == 0:
        return rows.limit(0).select(F.lit(0).cast("long").alias("rank"), "location", "item_id", "qty",
                                    F.lit(0).cast("long").alias("total_rows"),
                                    F.lit(0).cast("long").alias("total_pages"), F.lit(0).alias("page"))
    skip = (served - 1) * page_size
    order = page_order(rows)
    chunk = rows.orderBy(*order).offset(skip).limit(page_size)
    numbered = chunk.withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    return numbered.select((F.col("_i") + F.lit(skip)).cast("long").alias("rank"), "location", "item_id", "qty",
                           F.lit(total).cast("long").alias("total_rows"),
                           F.lit(pages).cast("long").alias("total_pages"), F.lit(served).cast("int").alias("page"))


def interleave_by_location(predictions: DataFrame) -> DataFrame:
    """Round-robin order over stores, each store's largest predicted qty first.

    turn numbers a store's rows by qty desc, item_id asc (null as 'null'). The place of a row in
    (turn, store) order is the number of rows of earlier turns plus its rank among the rows of its own
    turn, so no global sort is needed: a turn holds at most one row per store, and the running count of
    earlier turns is a cumulative sum over one row per turn.
    """
    loc = F.coalesce(F.col("location"), F.lit("null"))
    item = F.coalesce(F.col("item_id"), F.lit("null"))
    keyed = predictions.withColumn("_loc", loc)
    w = Window.partitionBy("_loc").orderBy(F.col("qty").desc(), item.asc(), F.col("item_id").asc_nulls_first())
    turned = keyed.withColumn("turn", F.row_number().over(w).cast("long"))
    in_turn = turned.withColumn("_in_turn", F.row_number().over(Window.partitionBy("turn").orderBy("_loc")))
    # One row per turn: bounded by the largest number of predictions of one store.
    per_turn = turned.groupBy("turn").agg(F.count(F.lit(1)).alias("_n"))
    earlier = per_turn.select("turn", F.coalesce(F.sum("_n").over(
        Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    placed = in_turn.join(earlier, "turn")
    return placed.select((F.col("_earlier") + F.col("_in_turn")).cast("long").alias("position"), "location",
                         "item_id", "qty", "turn")


def forecast_summary(predictions: DataFrame, errors: DataFrame, items_file: str, transactions_file: str) -> DataFrame:
    """One row: MAE rounded half up to 4 places, prediction count, input base names, run time (UTC)."""
    from cartograph.functions import round_half_up

    mae = mean_absolute_error(errors).select("mae").scalar()
    return predictions.agg(F.count(F.lit(1)).alias("total_rows")).select(
        round_half_up(mae, 4).alias("mae"), F.col("total_rows").cast("long"),
        F.lit(items_file).alias("items_file"), F.lit(transactions_file).alias("transactions_file"),
        F.current_timestamp().alias("generated_at"))
