"""Learned weekly demand per (location, item), weeks without sales included.

Every training week but the first is a lesson: what was known before it, and what then sold. The same figures before
the week in question give its forecast. Errors are counted on a log scale, so the model learns ln(1 + units).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.operators.forecast import SERIES

LESSON_WEEKS = 8  # newest training weeks to learn from


def demand_features(train: DataFrame, weeks: list[int]) -> DataFrame:
    """One row per series and week of ``weeks`` before which it had sales: figures from earlier weeks, and ``units`` sold.

    ``train`` holds (location, item_id, week, qty) from week 0 on. Weeks without a row count as weeks of 0 units. Item
    and store totals are small tables of their own, so each series is shuffled once.
    """
    week = F.explode(F.array(*[F.lit(w).cast("bigint") for w in weeks])).alias("at")

    def before(*keys: str) -> DataFrame:
        """Mean weekly units of each value of ``keys`` before each week."""
        past = train.groupBy(*keys, "week").agg(F.sum("qty").alias("qty")).select("*", week).where("week < at")
        return past.groupBy(*keys, "at").agg((F.sum("qty") / F.first("at")).alias("rate"))

    series = train.groupBy(*SERIES).agg(F.collect_list(F.struct("week", "qty")).alias("sold")).select("*", week)
    earlier = F.filter("sold", lambda s: s["week"] < F.col("at"))

    def units(sold: Column) -> Column:
        return F.aggregate(sold, F.lit(0).cast("bigint"), lambda total, s: total + s["qty"])

    own = series.select(*SERIES, "at", (units(earlier) / F.col("at")).alias("own"), (F.size(earlier) / F.col("at")).alias("active"),
                        units(F.filter("sold", lambda s: s["week"] == F.col("at") - 1)).alias("last"),
                        units(F.filter("sold", lambda s: s["week"] == F.col("at"))).alias("units")).where("own > 0")
    item, store, total = before("item_id").alias("i"), before("location").alias("s"), before().alias("t")
    own = own.alias("o")
    known = (own.join(item, F.col("o.item_id").eqNullSafe(F.col("i.item_id")) & (F.col("o.at") == F.col("i.at")))
             .join(store, F.col("o.location").eqNullSafe(F.col("s.location")) & (F.col("o.at") == F.col("s.at")))
             .join(total, F.col("o.at") == F.col("t.at")))
    log = {"own": F.log1p("o.own"), "last": F.log1p("o.last"), "item": F.log1p("i.rate"), "store": F.log1p("s.rate"),
           "share": F.log1p(F.col("i.rate") * F.col("s.rate") / F.col("t.rate")), "active": F.col("o.active")}
    known = known.select("o.location", "o.item_id", "o.at", "o.units", *[c.alias(name) for name, c in log.items()])
    return known.withColumns({"own_share": F.col("own") * F.col("share"), "own_own": F.col("own") ** 2,
                              "share_share": F.col("share") ** 2})


FEATURES = ("own", "last", "item", "store", "share", "active", "own_share", "own_own", "share_share")


def learned_demand(train: DataFrame, week: int) -> DataFrame:
    """expected_qty of every series of ``train`` in ``week``, learned from the weeks before it.

    With a single training week there is nothing to learn from, and each series is expected to sell as in that week.
    """
    lessons = list(range(max(1, week - LESSON_WEEKS), week))
    if not lessons:
        return train.groupBy(*SERIES).agg(F.sum("qty").cast("double").alias("expected_qty"))
    columns = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = columns.transform(demand_features(train, lessons)).select("features", F.log1p("units").alias("label"))
    model = LinearRegression(regParam=1e-4, solver="normal").fit(past)
    predicted = model.transform(columns.transform(demand_features(train, [week])))
    return predicted.select(*SERIES, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("expected_qty"))


def log_error(predictions: DataFrame, test: DataFrame, column: str) -> Column:
    """Root mean square of ln(1 + predicted) - ln(1 + actual), a series without sales in ``test`` having sold 0 units."""
    sold = test.select(*[F.col(c).alias(f"_{c}") for c in SERIES], F.col("qty").alias("_actual"))
    same = F.col("location").eqNullSafe(F.col("_location")) & F.col("item_id").eqNullSafe(F.col("_item_id"))
    gap = F.log1p(F.col(column).cast("double")) - F.log1p(F.coalesce("_actual", F.lit(0)).cast("double"))
    return predictions.join(sold, same, "left").select(F.sqrt(F.avg(gap * gap))).scalar()
