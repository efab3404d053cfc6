"""A reproducible shuffle of a table into equal shards, as a keyed permutation of its row numbers.

Rows are numbered by file and position, so the number needs no shuffle. A Feistel network permutes the
numbers; a row's new number gives its shard and its slot there, which anyone can compute for any row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table
from cartograph.sources.tables import ORDER_COLS

ROUNDS = 6
MAX_WALK = 32


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """A pseudorandom permutation of 0 .. n-1.

    The halves of the network are the residues of a grid of a x b cells, a = ceil(sqrt(n)), that holds n and
    fewer than a further numbers. A result of n or more goes through the network again (cycle walking).
    Up to n = 1,000 a walk can't exceed ``MAX_WALK`` steps; beyond, its chance is under 1e-40, and such a
    row would raise an error instead of being misplaced.
    """
    a = max(math.isqrt(max(n - 1, 0)) + 1, 1)
    b = max(-(-n // a), 1)

    def network(x: Column) -> Column:
        # left and right live in one struct, so that each round is computed once
        halves = F.struct(F.floor(x / b).cast("bigint").alias("l"), (x % b).alias("r"))

        def step(state: Column, k: Column) -> Column:
            even = k % 2 == 0
            left = F.when(even, F.pmod(state.l + F.pmod(F.xxhash64(F.lit(seed), k, state.r), F.lit(a)), F.lit(a)))
            right = F.when(~even, F.pmod(state.r + F.pmod(F.xxhash64(F.lit(seed), k, state.l), F.lit(b)), F.lit(b)))
            return F.struct(F.coalesce(left, state.l).cast("bigint").alias("l"),
                            F.coalesce(right, state.r).cast("bigint").alias("r"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: s.l * b + s.r)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), network(number),
                         lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("the permutation did not end")).cast("bigint"))


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of a table read with its file order columns.

    Shards differ by one row at most, and slots count from 0 without gaps. The same files, seed and number
    of shards always give the same result. Nulls and repeated rows are rows like any other; columns named
    shard or slot are replaced; an empty table stays empty.
    """
    path, row = ORDER_COLS
    # One row for each input file, which Spark's driver lists anyway.
    files = rows.groupBy(path).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(path)) - F.col("_rows")
    files = files.select(F.col(path).alias("_path"), before.alias("_before"))
    n = rows.count()
    place = permute(F.col("_before") + F.col(row), n, seed)
    return (rows.drop("shard", "slot").join(F.broadcast(files), F.col(path) == F.col("_path"))
            .withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards))
            .drop("_path", "_before", "_place", *ORDER_COLS))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in slot order within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(corpus_table(spark, folder, "documents", with_order=True), shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
