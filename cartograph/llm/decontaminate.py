"""Words of documents that a benchmark item also contains, found by a prefix-filtered join.

A benchmark item is searched for in windows of ten words. A document can only contain a window whose rarest
shingle it has, so that shingle alone, the window's prefix, is joined:

1. count how often each shingle of the benchmark stands in the documents, and order shingles by it;
2. find the places of prefix shingles in the documents, each with the words around it;
3. join them to the windows, drop windows that would reach over the ends of the document, and compare all words.

Both scans of the documents pick shingles with a filter of fixed size, so the benchmark may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table, may_contain, stored, value_filter
from cartograph.llm.textscan import mix, text_slices, window_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _shingles(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, different for each size."""
    return mix(window_hashes(values, size) + np.uint64(size)).view(np.int64)


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the benchmark: words (their hashes), size, shingles, and the item_ids that have them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words, values = part.lower_words()
                ids, rows = [], []
                for k, (low, high) in enumerate(zip(words.first, words.first[1:])):
                    size = min(int(high - low), WINDOW_WORDS)
                    for at in range(low, high - size + 1 if size else low):
                        own = values[at:at + size]
                        rows.append((own.view(np.int64), _shingles(own, min(size, SHINGLE_WORDS))))
                        ids.append(part.low + k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids, pa.int64())), *(pa.array([r[c] for r in rows], pa.list_(pa.int64())) for c in (0, 1))],
                    ["item_id", "words", "shingles"])

    found = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).mapInArrow(
        cut, "item_id string, words array<bigint>, shingles array<bigint>")
    return found.groupBy("words").agg(F.first("shingles").alias("shingles"), F.collect_set("item_id").alias("item_ids"))


def _count_shingles(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """shingle and how often it stands in the documents, for all of ``shingles`` that do."""
    bits = docs.sparkSession.sparkContext.broadcast(value_filter(shingles, "shingle"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, values = part.lower_words()
                for size in sizes:
                    found = _shingles(values, size)
                    each = np.unique(found[may_contain(bits.value, found)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, each)], ["shingle", "places"])

    found = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "shingle bigint, places bigint")
    return found.groupBy("shingle").agg(F.sum("places").alias("places"))


def _places(docs: DataFrame, prefixes: DataFrame, sizes: list[int]) -> DataFrame:
    """doc_id, text_hash and n_words of every row, and ``places``: shingle, position and the words around it."""
    bits = docs.sparkSession.sparkContext.broadcast(value_filter(prefixes, "shingle"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    around = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                words, values = part.lower_words()
                text = words.text
                at, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for size in sizes:
                    found = _shingles(values, size)
                    at.append(np.flatnonzero(may_contain(bits.value, found) & (text[:len(found)] == text[size - 1:][:len(found)])))
                    keys.append(found[at[-1]])
                at, keys = np.concatenate(at), np.concatenate(keys)
                order = np.argsort(at, kind="stable")
                at, keys = at[order], keys[order]
                near = values.view(np.int64).take(at[:, None] + around, mode="clip") if len(at) else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(around), near.ravel())
                place = pa.StructArray.from_arrays([pa.array(keys), pa.array(at - words.first[text[at]]), lists], ["shingle", "position", "near"])
                rows = batch.slice(part.low, part.high - part.low)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(words.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(np.searchsorted(text[at], np.arange(len(words.counts) + 1)).astype(np.int32), place)],
                    ["doc_id", "text_hash", "n_words", "places"])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text), text).mapInArrow(
        find, f"doc_id {kind}, text_hash bigint, n_words bigint, places array<struct<shingle: bigint, position: bigint, near: array<bigint>>>")


def benchmark_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_words, n_hit and item_ids for every document.

    A word is hit if it lies in an occurrence of a window: ``WINDOW_WORDS`` consecutive words of an item, or all
    words of a shorter one. Words are runs of letters, digits and characters outside ASCII, without regard to
    the case of A-Z. item_ids are the items with such windows, as sorted strings. Null and empty texts have no
    words, items without words or id name nothing, and repeated rows get equal results.
    """
    windows = stored(_windows(items), "benchmark-windows")
    shingles = windows.select("words", "item_ids", F.posexplode("shingles").alias("at", "shingle"))
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect())
    counts = _count_shingles(docs, shingles, sizes)
    rarest = F.min(F.struct("places", "shingle", "at"))  # a shingle that no document has rules its window out
    known = shingles.join(counts, "shingle", "left").withColumn("places", F.coalesce("places", F.lit(0)))
    prefixes = stored(known.groupBy("words").agg(rarest.alias("prefix"), F.first("item_ids").alias("item_ids"))
                      .where("prefix.places > 0").select("words", "item_ids", "prefix.shingle", "prefix.at"), "prefixes")

    scanned = stored(_places(docs, prefixes, sizes), "places")
    start, size = F.col("position") - F.col("at"), F.size("words")
    fits = (start >= 0) & (start + size <= F.col("n_words"))
    same = F.slice("near", F.lit(WINDOW_WORDS) - F.col("at"), size) == F.col("words")
    hits = (scanned.select("doc_id", "text_hash", "n_words", F.inline("places")).join(prefixes, "shingle").where(fits & same)
            .select("doc_id", "text_hash", "item_ids", F.sequence(start, start + size - 1).alias("hit")))
    found = hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    joined = scanned.join(found, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                         F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in the benchmark, and a digest of the items they are from."""
    found = benchmark_words(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
