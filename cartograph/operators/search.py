"""Storefront search replay: how many active products each logged search returns.

A search matches a product when its lowercased text is contained in the lowercased name or category, or
its raw text in the id. Substring containment has no equi-join key, so candidates come from a gram
index: every distinct 1-, 2- and 3-character substring of the product fields. A search of length 3 or
more probes only with its rarest 3-gram (every matching product contains it), a shorter one with the
whole text; candidates are then checked exactly. Blank searches match every active product, counted
once. No search is paired with products that lack its rarest gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import is_blank
from cartograph.session import materialize

GRAM = 3


def _windows(text: F.Column, k: int) -> F.Column:
    """Every overlapping k-character substring, found in one linear regex scan (zero-width lookahead)."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % k), 1)


def _grams(text: F.Column, max_len: int) -> F.Column:
    """Distinct substrings of length 1..max_len."""
    return F.array_distinct(F.flatten(F.array(*[_windows(text, k) for k in range(1, max_len + 1)])))


def search_matches(searches: DataFrame, products: DataFrame) -> DataFrame:
    """(search_id, matches) for every search row.

    ``searches`` has search_id and query_text; ``products`` are product rows (repeats count) with id,
    name, category, sale_status and, optionally, a stable row identity ``_pid`` (such as the row's file
    position); without it one is generated.
    """
    pid = F.col("_pid") if "_pid" in products.columns else F.monotonically_increasing_id()
    active = products.where(F.col("sale_status") == 1).select(
        pid.alias("_pid"), "id", F.lower("name").alias("lname"),
        F.lower("category").alias("lcat"))
    n_active = active.select(F.count(F.lit(1))).scalar()
    fields = active.select("_pid", F.explode(F.array(
        F.struct(F.lit("t").alias("kind"), F.col("lname").alias("text")),
        F.struct(F.lit("t").alias("kind"), F.col("lcat").alias("text")),
        F.struct(F.lit("i").alias("kind"), F.col("id").alias("text")))).alias("f")).where(F.col("f.text").isNotNull())
    index = fields.select("_pid", "f.kind", F.explode(_grams(F.col("f.text"), GRAM)).alias("gram")).distinct()
    df_gram = index.groupBy("kind", "gram").agg(F.count(F.lit(1)).alias("freq"))

    blank = is_blank(F.col("query_text"))
    typed = searches.select("search_id", "query_text", blank.alias("_blank"))
    # Each distinct text gets a stable id (the table is checkpointed), so gram rows carry the id and
    # never the text: a pasted text of L characters costs L small rows, not L copies of itself.
    texts = materialize(typed.where(~F.col("_blank")).select("query_text").distinct()
                        .withColumn("_tid", F.monotonically_increasing_id()))
    needles = texts.select("_tid", F.explode(F.array(
        F.struct(F.lit("t").alias("kind"), F.lower("query_text").alias("needle")),
        F.struct(F.lit("i").alias("kind"), F.col("query_text").alias("needle")))).alias("q")) \
        .select("_tid", "q.kind", "q.needle")
    probes = needles.select("_tid", "kind", F.explode(F.when(
        F.length("needle") >= GRAM, F.array_distinct(_windows(F.col("needle"), GRAM))).otherwise(F.array("needle")))
        .alias("gram"))
    rated = probes.join(df_gram, ["kind", "gram"], "left")
    rarest = rated.groupBy("_tid", "kind").agg(
        F.min_by(F.struct(F.coalesce(F.col("freq"), F.lit(0)).alias("freq"), "gram"),
                 F.struct(F.coalesce(F.col("freq"), F.lit(0)), "gram")).alias("pick"))
    hits = (rarest.where(F.col("pick.freq") > 0).select("_tid", "kind", F.col("pick.gram").alias("gram"))
            .join(index, ["kind", "gram"]).join(needles, ["_tid", "kind"]).join(active, "_pid"))
    ok = F.when(F.col("kind") == "t",
                F.coalesce(F.col("lname").contains(F.col("needle")), F.lit(False))
                | F.coalesce(F.col("lcat").contains(F.col("needle")), F.lit(False))) \
        .otherwise(F.coalesce(F.col("id").contains(F.col("needle")), F.lit(False)))
    per_tid = (hits.where(ok).select("_tid", "_pid").distinct()
               .groupBy("_tid").agg(F.count(F.lit(1)).alias("_n")))
    per_text = texts.join(per_tid, "_tid").select("query_text", "_n")
    counted = typed.join(per_text, "query_text", "left")
    matches = F.when(F.col("_blank"), n_active).otherwise(F.coalesce(F.col("_n"), F.lit(0)))
    return counted.select("search_id", matches.cast("long").alias("matches"))
