"""Streaming queries over a data folder: each runs its stream to completion and returns the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartograph.session import work_dir
from cartograph.streaming import jobs
from cartograph.streaming.pairs import incremental_pair_counts


def popularity_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running units sold per item while line files arrive."""
    return jobs.running_popularity(spark, folder, base or work_dir(spark, "popularity_stream"))


def weekly_sales_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running weekly units per store and item from a fixed origin."""
    return jobs.running_weekly_sales(spark, folder, base or work_dir(spark, "weekly_sales_stream"))


def cart_lines_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Current cart lines while event files arrive late and repeated."""
    return jobs.running_cart_lines(spark, folder, base or work_dir(spark, "cart_lines_stream"))


def pair_counts_incremental(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Item pair counts kept equal to a full recount as line files arrive."""
    return incremental_pair_counts(spark, folder, base or work_dir(spark, "pair_counts"))
