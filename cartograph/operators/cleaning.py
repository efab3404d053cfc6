"""Repair of sales lines: item ids as the catalog writes them, store codes without padding, and a reason for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBLEMS = ("missing date", "missing item", "unknown item")


def _without_zeros(item_id: Column) -> Column:
    return F.ltrim(item_id, F.lit("0"))


def clean_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of ``lines`` with its item_id and location repaired and a ``problem``, null for a usable line.

    An id of the catalog stays as it is. Others lose the spaces around them and, if the catalog still doesn't know them
    but holds exactly one id that differs in leading zeros only, become that one. Lines meet the catalog's ids once,
    grouped by what is left without spaces and zeros; cleaning clean lines again changes nothing.
    """
    known = (catalog.where(F.col("item_id").isNotNull()).select("item_id").distinct()
             .groupBy(_without_zeros(F.trim("item_id")).alias("_bare")).agg(F.collect_list("item_id").alias("_known")))
    trimmed = F.trim("item_id")
    met = lines.withColumn("_bare", _without_zeros(trimmed)).join(known, "_bare", "left")
    twins = F.filter("_known", lambda k: _without_zeros(k) == _without_zeros(trimmed))
    repaired = (F.when(F.array_contains("_known", F.col("item_id")), F.col("item_id"))
                .when(F.array_contains("_known", trimmed) | (trimmed == ""), trimmed)
                .when(F.size(twins) == 1, twins[0])
                .otherwise(trimmed))
    cleaned = met.withColumns({"item_id": repaired, "_raw": F.col("item_id")})
    problem = (F.when(F.col("updated_date").isNull(), PROBLEMS[0])
               .when(F.coalesce(F.trim("_raw"), F.lit("")) == "", PROBLEMS[1])
               .when(~F.coalesce(F.array_contains("_known", F.col("item_id")), F.lit(False)), PROBLEMS[2]))
    cleaned = cleaned.withColumn("problem", problem)
    if "location" in lines.columns:
        cleaned = cleaned.withColumn("location", F.trim("location"))
    return cleaned.select(*lines.columns, "problem")
