"""Groups of near-identical documents by min-max hashing of their word shingles.

A document is the set of its five-word shingles. Each hash function gives two signature values, the smallest
and the largest hash of the set; both agree between two sets with a probability equal to their Jaccard
similarity, so half the hash evaluations give a signature of the same length. Sets that agree in all values of
a band are candidates, and each candidate link is confirmed on the full sets.

Equal sets are merged first. In a bucket of up to ``SMALL_BUCKET`` sets all pairs are compared; in a larger one
every set is compared with the bucket's hub, the set that shares buckets with most others: the original in a
group of edited copies. So the work grows with the documents and not with the square of a group.

Sets of a large bucket that the hub leaves in different groups may still be similar to each other. Those pairs
are found exactly: with shingles ordered by rarity, similar sets share one of their first quarter, and early
enough for the required number to follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.components import components
from cartograph.llm.tables import corpus_table, stored
from cartograph.llm.textscan import LOWER, NON_SPACE, Words, mix, per_text, span_hashes, text_slices, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
HASHES = 64  # two signature values each
BANDS = 32  # of four values: a pair at the threshold shares none with a probability of 5e-6
SMALL_BUCKET = 24
_HASH_BITS = 52  # of a shingle; the other bits number the texts of a slice
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin (and end, as in Words)."""
    hashes, text, counts = span_hashes(data, words.starts, words.ends), words.text, words.counts
    full = window_hashes(hashes, SHINGLE_WORDS)
    inside = text[:len(full)] == text[SHINGLE_WORDS - 1:][:len(full)]
    found, owner = [full[inside]], [text[:len(full)][inside]]
    for size in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
        short = np.flatnonzero(counts == size)
        value = np.full(len(short), size, np.uint64)
        for k in range(size):
            value = mix(value + hashes[words.first[short] + k])
        found.append(value)
        owner.append(short)
    keys = np.concatenate(owner).astype(np.uint64) << np.uint64(_HASH_BITS)
    keys = np.unique(keys | (np.concatenate(found) >> np.uint64(64 - _HASH_BITS)))
    first = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(_HASH_BITS))
    first = np.append(first, len(keys))  # the number after the last text may not fit above the hash
    return keys & np.uint64((1 << _HASH_BITS) - 1), first


def _set_ids(sets: np.ndarray, first: np.ndarray) -> pa.Array:
    sums = [per_text(np.add, mix(sets + np.uint64(k)), first, 0) for k in (1, 1 << 60)]
    return pa.array([x.tobytes() for x in np.stack(sums, 1)], pa.binary())


def _band_hashes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    small, values = mix(sets).astype(np.uint32), []
    for multiplier in _MULTIPLIERS:
        hashed = small * multiplier
        values += [per_text(np.minimum, hashed, first, 0), per_text(np.maximum, hashed, first, 0)]
    width = 2 * HASHES // BANDS
    bands = [np.full(len(first) - 1, k, np.uint64) for k in range(BANDS)]
    for k in range(BANDS):
        for value in values[k * width:(k + 1) * width]:
            bands[k] = mix(bands[k] * np.uint64(31) + value)
    return np.stack(bands, 1).view(np.int64)


def _scan(batches: Iterator[pa.RecordBatch], sketch: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            data = LOWER[part.data]
            sets, first = shingle_sets(data, part.words(NON_SPACE))
            rows = batch.column(0).slice(part.low, part.high - part.low)
            columns = [rows, pa.array(np.diff(first)), _set_ids(sets, first)]
            if sketch:
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * BANDS
                columns.append(pa.ListArray.from_arrays(offsets, _band_hashes(sets, first).ravel()))
            else:
                columns.append(pa.ListArray.from_arrays(first.astype(np.int32), sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands" if sketch else "shingles"])


def _scanned(docs: DataFrame, sketch: bool) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    last = "bands" if sketch else "shingles"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        lambda batches: _scan(batches, sketch),
        f"doc_id {kind}, n_shingles bigint, set_id binary, {last} array<bigint>")


def _buckets(sets: DataFrame) -> DataFrame:
    """node, band and size of each bucket with several sets."""
    placed = sets.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(placed.join(shared, "band"), "buckets")


def _candidates(placed: DataFrame) -> DataFrame:
    """Pairs a, b of set numbers to compare: all of small buckets, those with the hub of large ones."""
    members = placed.where(F.col("size") <= SMALL_BUCKET).groupBy("band").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    later = F.transform("nodes", lambda a, k: F.transform(
        F.slice("nodes", k + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    small = members.select(F.inline(F.flatten(later)))

    large = placed.where(F.col("size") > SMALL_BUCKET)
    company = large.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = large.join(company, "node").groupBy("band").agg(
        F.max(F.struct("company", (-F.col("node")).alias("node"))).alias("hub"))
    starred = large.join(hubs, "band").select(F.col("node").alias("a"), (-F.col("hub.node")).alias("b")).where("a <> b")
    return small.union(starred.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def _undecided(placed: DataFrame, roots: DataFrame) -> DataFrame:
    """node and root of the sets in large buckets that hold more than one group."""
    large = placed.where(F.col("size") > SMALL_BUCKET).join(roots, "node", "left").select(
        "band", "node", F.coalesce("root", "node").alias("root"))
    mixed = large.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    mixed = stored(mixed.select("band"), "mixed-buckets")  # next to a plain table a very large bucket needn't go to one task
    return large.join(mixed, "band").select("node", "root").distinct()


def _remaining(full: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs a, b of ``members`` with different roots that can still be similar, by their rarest shingles.

    Shingles that only one group has come first in the order; they take places, but can't link two groups.
    """
    rows = stored(full.join(members, "node").select("node", "root", "n", F.explode("shingles").alias("shingle")), "undecided")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("root").alias("low"), F.max("root").alias("high"))
    shared = stored(shared.where("low < high").select("shingle", "sets"), "shared-shingles")
    own = Window.partitionBy("node")
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "shingle"))
    early = rows.join(shared, "shingle").withColumn("place", place).where(100 * (F.col("n") - F.col("place") + 1) >= SIMILARITY * F.col("n"))
    early = stored(early.select("shingle", "node", "root", "n", "place"), "rare-shingles")

    # Only sets outside the most frequent group of a shingle look for partners, so a large group isn't paired with itself.
    groups = early.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", "count").alias("main"))
    seeking = stored(early.join(groups, "shingle").where("root <> main").drop("main"), "seeking")
    left, right = (side.select(*(F.col(c).alias(f"{c}_{name}") for c in early.columns)) for side, name in ((seeking, "a"), (early, "b")))
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = (100 + SIMILARITY) * most >= SIMILARITY * (F.col("n_a") + F.col("n_b"))
    found = left.join(right, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("root_a") != F.col("root_b")) & enough)
    return found.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _links(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    left, right = (full.select(*(F.col(c).alias(f"{c}_{side}") for c in full.columns)) for side in "ab")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    compared = pairs.join(left, F.col("a") == F.col("node_a")).join(right, F.col("b") == F.col("node_b")).withColumn("common", common)
    return compared.where(100 * F.col("common") >= SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked from a similarity of 75 % on; component_id is the smallest doc_id that links reach, and
    kept marks the document that has it. White space separates words, A-Z count as a-z, and a text of fewer
    than five words is one shingle. A null, empty or blank text has no shingles and stands alone. Repeated rows
    are equal texts; a null doc_id counts only where a group has no other.
    """
    sketched = stored(_scanned(docs, True), "sketches")
    sets = sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    placed = _buckets(sets)
    pairs = stored(_candidates(placed), "pairs")

    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        sets.select("node", "set_id", "first_id", "n"), "node")
    texts = docs.select("doc_id", "text").join(named.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    full = _scanned(texts, False).select("set_id", "shingles").join(named, "set_id").dropDuplicates(["node"])
    full = stored(full.select("node", "n", "shingles"), "shingles")

    roots = components(_links(pairs, full))
    more = _links(_remaining(full, _undecided(placed, roots)), full)
    roots = components(roots.toDF("a", "b").union(more))
    rooted = sets.select("node", "set_id", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_id", "component_id")
    joined = sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
