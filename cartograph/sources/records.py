"""JSON record files (the storefront's artifacts) and Parquet sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartograph.sources.tables import MissingInputError

ARRAY_RECORDS = 10_000  # of one JSON array file


def write_records(df: DataFrame, path: str, layout: str = "lines") -> None:
    """Write rows as UTF-8 JSON records, null fields kept as ``null``.

    ``layout="lines"`` writes JSON Lines; ``layout="array"`` writes files of one JSON array each, the form
    a browser fetches, with at most ARRAY_RECORDS records. Both are written in parallel.
    """
    if layout == "lines":
        df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
        return
    if layout != "array":
        raise ValueError(f"unknown layout {layout!r}; use 'lines' or 'array'")
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    block = F.floor(F.monotonically_increasing_id() % (1 << 33) / ARRAY_RECORDS)  # of the rows of a partition
    arrays = (df.select(record.alias("j"), F.spark_partition_id().alias("_part"), block.alias("_block"))
              .groupBy("_part", "_block")
              .agg(F.concat(F.lit("["), F.concat_ws(",", F.collect_list("j")), F.lit("]")).alias("value")))
    arrays.select("value").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_records(spark: SparkSession, path: str, schema: StructType, optional: bool = False) -> DataFrame:
    """Read JSON records written as JSON Lines or as JSON arrays, with a fixed schema.

    An absent file is an error, unless ``optional``, in which case the result is an empty table
    with the schema. Arrays spread over several lines are detected from the first line of the input.
    """
    if not _path_exists(spark, path):
        if optional:
            return spark.createDataFrame([], schema)
        raise MissingInputError(f"missing input file: {path}")
    line = F.trim("value")
    ends = F.substring(line, 1, 1).alias("first"), F.substring(line, -1, 1).alias("last")
    found = spark.read.text(path).where(line != "").select(*ends).first()
    multiline = found is not None and found["first"] == "[" and found["last"] != "]"
    return spark.read.schema(schema).option("multiLine", multiline).option("encoding", "UTF-8").json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing an earlier run's output at the same path."""
    df.write.mode("overwrite").parquet(path)
