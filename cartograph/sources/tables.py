"""Parquet inputs: checked scans, newest-snapshot selection and the union of sales periods."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns carrying each row's position in the input files, for "first row in file order" rules.
ORDER_COLS = ("_src_file", "_src_row")


class MissingInputError(ValueError):
    """An input file, or a required column in it, does not exist."""


def read_table(spark: SparkSession, path: str, required: Sequence[str] = (), with_order: bool = False) -> DataFrame:
    """Scan a Parquet table and check that the ``required`` columns exist.

    With ``with_order`` the file path and row index of every row are added as ``_src_file`` and
    ``_src_row``, so operators can take an item's first row in file order without a global sort.
    """
    try:
        df = spark.read.parquet(path)
        columns = df.columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"missing input file: {path}") from exc
        raise
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingInputError(f"{path}: missing required columns: {', '.join(missing)}")
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias(ORDER_COLS[0]),
                       F.col("_metadata.row_index").alias(ORDER_COLS[1]))
    return df


def newest_files(spark: SparkSession, folder: str, pattern: str, n: int) -> list[str]:
    """Paths of the ``n`` most recently modified tables in ``folder`` whose names match the glob ``pattern``, newest first.

    A table is a single file, or a folder of part files as new as the newest of them. The listing runs as a Spark job
    over file metadata only (the file content is never read). Fails naming the pattern when fewer match.
    """
    base = urlparse(folder).path.rstrip("/") + "/"
    try:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(f"{folder.rstrip('/')}/{pattern}").select("path", "modificationTime"))
        inside = F.locate(base, F.col("path")) + len(base)
        name = F.substring_index(F.substr("path", inside), "/", 1)
        table = F.concat(F.substr("path", F.lit(1), inside - 1), name)
        newest = listing.groupBy(table.alias("table")).agg(F.max("modificationTime").alias("time"))
        found = [r["table"] for r in newest.orderBy(F.col("time").desc(), F.col("table").desc()).limit(n).collect()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"no file matching {pattern!r} in {folder}") from exc
        raise
    if len(found) < n:
        raise MissingInputError(f"no file matching {pattern!r} in {folder}" if not found else
                                f"only {len(found)} of {n} files matching {pattern!r} in {folder}")
    return found


def latest_file(spark: SparkSession, folder: str, pattern: str) -> str:
    """Path of the most recently modified table in ``folder`` whose name matches the glob ``pattern``."""
    return newest_files(spark, folder, pattern, 1)[0]


def read_latest(spark: SparkSession, folder: str, pattern: str, required: Sequence[str] = (),
                with_order: bool = False) -> DataFrame:
    """Read only the newest table of ``folder`` matching ``pattern``; fails naming the pattern if none."""
    return read_table(spark, latest_file(spark, folder, pattern), required, with_order)


TRANSACTION_KEYS = ("customer_id", "item_id", "updated_date")


def union_transactions(*named: tuple[str, DataFrame]) -> DataFrame:
    """Append sales periods on their shared key columns, keeping every row.

    Each argument is ``(table name, frame)``. customer_id and item_id become text (the decimal digits
    of a numeric id) and updated_date a timestamp without time zone, so periods exported with different
    types line up. A table missing a key column fails with the table and column names.
    """
    out = None
    for name, df in named:
        missing = [c for c in TRANSACTION_KEYS if c not in df.columns]
        if missing:
            raise MissingInputError(f"{name}: missing required columns: {', '.join(missing)}")
        part = df.select(F.col("customer_id").cast("string").alias("customer_id"),
                         F.col("item_id").cast("string").alias("item_id"),
                         F.col("updated_date").cast("timestamp_ntz").alias("updated_date"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_transactions needs at least one table")
    return out
