"""Differences between two exports of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """key, change, changed_columns, old, new for every key that differs between the exports, each with one row a key.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names, in order, the columns whose stored values
    differ, a null being equal to a null and text compared exactly. ``old`` and ``new`` are the rows as structs.
    """
    columns = sorted(c for c in old.columns if c != key and c in new.columns)
    before = old.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("old"))
    after = new.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("new"))
    both = before.join(after, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    marked = both.select(F.coalesce("_new_key", "_old_key").alias(key), change.alias("change"), "old", "new",
                         F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
                         .alias("changed_columns"))
    return marked.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
