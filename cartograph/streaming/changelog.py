"""A stored table kept current per micro-batch.

Each batch writes only its changed keys to its own folder (``batch_id=N``, rewritten if the batch is
replayed). Every ``compact_every`` batches the current table is written once more as a snapshot
(``<table>__snapshot/version=N``); readers take the latest snapshot and only the batches after it, so
reading stays proportional to the table, not to its history.

A table is a log of latest values, or, with ``additive``, of changes that add up. Batches of an additive table are
written without reading it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPACT_EVERY = 20


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> tuple[int | None, DataFrame | None]:
    snaps = read_or_none(spark, f"{table}__snapshot")
    if snaps is None:
        return None, None
    versions = snaps.select("version").distinct()
    if before is not None:
        versions = versions.where(F.col("version") < before)
    row = versions.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        return None, None
    v = int(row["v"])
    return v, snaps.where(F.col("version") == v).drop("version")


def current(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType,
            upto: int | None = None, additive: bool = False) -> DataFrame:
    """Latest row, or sums of all rows, per key: the newest snapshot plus every batch written after it.

    With ``upto``, the table as that batch left it. Its own snapshot isn't read, since a replay may be writing it.
    A batch has one row per key, so a table that came in one batch is returned as stored, without another shuffle.
    """
    values = [c for c in schema.fieldNames() if c not in keys]
    version, snapshot = _latest_snapshot(spark, table, upto)
    log = read_or_none(spark, table)
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*keys, *values, F.lit(version).cast("long").alias("batch_id")))
    if log is not None:
        recent = log if version is None else log.where(F.col("batch_id") > version)
        if upto is not None:
            recent = recent.where(F.col("batch_id") <= upto)
        parts.append(recent.select(*keys, *values, "batch_id"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if len(parts) == 1 and rows.select("batch_id").distinct().count() == 1:
        return rows.select(*keys, *[F.col(c).cast(schema[c].dataType).alias(c) for c in values])
    if additive:
        return rows.groupBy(*keys).agg(*(F.sum(c).cast(schema[c].dataType).alias(c) for c in values))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def write_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str] = (),
                schema: StructType | None = None, compact_every: int = COMPACT_EVERY, additive: bool = False) -> None:
    """Write one micro-batch's changed rows; every ``compact_every`` batches also write a snapshot."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))
    if schema is not None and keys and compact_every > 0 and (batch_id + 1) % compact_every == 0:
        spark = batch.sparkSession
        snap = current(spark, table, keys, schema, upto=batch_id, additive=additive)
        (snap.withColumn("version", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{table}__snapshot"))
