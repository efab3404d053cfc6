"""Nightly refresh: rebuild every storefront artifact in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.plans import forecast, graph, storefront
from cartograph.session import work_dir

STEPS = ("products", "popularity", "fbt_rules", "category_graph", "forecast")


def nightly_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Products, popularity, bought-together rules, the lift category graph and the forecast, in order.

    Each step writes under ``out_dir`` (a fresh folder below the checkpoint folder by default) and a
    step fails the run before the next starts. Returns one row per artifact: step, order, path, rows.
    """
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, "nightly")
    outputs = [
        storefront.products_job(spark, folder, f"{base}"),
        storefront.popularity_job(spark, folder, f"{base}"),
        storefront.fbt_rules_job(spark, folder, f"{base}"),
        graph.category_graph_lift_job(spark, folder, f"{base}/category_graph"),
        forecast.forecast_job(spark, folder, f"{base}/forecast"),
    ]
    paths = [f"{base}/products", f"{base}/popularity", f"{base}/fbt_rules", f"{base}/category_graph/edges",
             f"{base}/forecast/predictions"]
    summary = None
    for order, (step, df, path) in enumerate(zip(STEPS, outputs, paths), start=1):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(order).alias("order"), F.lit(path).alias("path"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
