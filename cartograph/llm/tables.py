"""Reading corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.session import work_dir
from cartograph.sources import read_table

TABLE_COLUMNS = {"documents": ("doc_id", "text"), "benchmark": ("item_id", "text"), "pages": ("page_id", "url")}


def corpus_table(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """Table ``name`` of ``folder``, its needed columns checked."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", TABLE_COLUMNS.get(name, ()), with_order)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so its plan runs once.

    Unlike a checkpoint this computes the rows a single time, and a lost executor cannot take them along. Spark keeps
    shuffle files until its driver collects garbage, so that is asked for here: the written rows don't need them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 24


def value_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Packed bits, 2 MB for any number of rows, of the values modulo ``FILTER_BITS`` that a bigint column has."""
    bit = F.pmod(column, F.lit(FILTER_BITS))
    flag = F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int"))
    found = rows.groupBy(F.floor(bit / 8).alias("at")).agg(F.bit_or(flag).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return table


def may_contain(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether ``value_filter`` saw each value, or another with the same remainder."""
    at = values.view(np.uint64) % np.uint64(FILTER_BITS)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
