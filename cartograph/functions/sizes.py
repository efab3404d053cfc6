"""Diaper size ladder used by the size-upsell recommender."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartograph.functions.text import trim_ws

# Diaper sizes from smallest to largest; the position is the size rank.
SIZE_ORDER = ("NB", "S", "M", "L", "XL", "XXL", "XXXL")


def size_rank(col: Column) -> Column:
    """Rank 0..6 of a trimmed, uppercased size on the diaper ladder; null for anything else."""
    norm = F.upper(trim_ws(col))
    expr = None
    for rank, label in enumerate(SIZE_ORDER):
        expr = (F.when(norm == label, F.lit(rank)) if expr is None else expr.when(norm == label, F.lit(rank)))
    return expr.cast("int")
