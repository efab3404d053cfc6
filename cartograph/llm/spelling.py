"""Spelling variants: words one edit apart, found by walking all words through one trie at the same time.

The trie is a table of its nodes and the letters that follow each. A frontier of (path, at, node, edits) states is joined
with it level by level; a state that reaches the end of its word with one edit, at the end of another, is a pair. Words
one edit apart agree on their first or on their last half, so every word is walked forwards and backwards and edited
in its second half only: frontiers stay small, and no node near the root is met by all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table, stored

MIN_LETTERS = 6
MIN_COUNT = 5
MIN_RATIO = 5  # a form stands at least so many times as often as its variant
TRIE_LETTERS = 48  # longer words, if any, are compared by what is left without one letter
TYPO_EVERY = 199
STORED_LEVELS = 4  # levels walked before the frontier is written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   typo_every: int | None = None) -> DataFrame:
    """word, n: runs of Latin letters (A-Z lower-cased) in all texts, with their number of occurrences.

    With ``typo_every`` a repeatable share of (document, word) pairs loses one letter, so that variants are known: those
    whose crc32 of ``<doc_id>:<word>`` it divides. Texts that are null, and a null doc_id, count as empty.
    """
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    plain = F.octet_length("run") == F.length("run")  # lower() would also change letters outside ASCII
    lowered = F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _LOWER))
    found = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lowered.alias("word"))
    if typo_every:
        mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = (F.col("_mark") % F.length("word")).cast("int")
        short = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
        found = found.withColumn("_mark", mark).select(
            F.when(F.col("_mark") % typo_every == 0, short).otherwise(F.col("word")).alias("word"))
    counted = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") >= min_count) & (F.length("word") >= min_letters))


def _half(path: Column) -> Column:
    """Length of a path's first half, its mark of direction included."""
    return (1 + F.floor((F.length(path) - 1) / 2)).cast("int")


def _trie(paths: DataFrame) -> DataFrame:
    """node, letters: what follows each prefix that holds a path's first half; an empty letter ends a word."""
    nodes = paths.select("path", F.explode(F.sequence(_half(F.col("path")), F.length("path"))).alias("at"))
    return (nodes.select(F.substr("path", F.lit(1), F.col("at")).alias("node"),
                         F.substr("path", F.col("at") + 1, F.lit(1)).alias("letter"))
            .groupBy("node").agg(F.collect_set("letter").alias("letters")))


def _advance(states: DataFrame, trie: DataFrame) -> DataFrame:
    """Move every state by one letter of its path, spending its edit in each way that can still lead to a word.

    States at the end of a word stay. Of two words of one length only the smaller letter is replaced, and of two lengths the longer word loses a letter:
    each pair is found from one side.
    """
    letter, after = F.substr("path", F.col("at") + 1, F.lit(1)), F.substr("path", F.col("at") + 2, F.lit(1))

    def state(node: Column, edits: int) -> Column:
        return F.struct((F.col("at") + 1).alias("at"), node.alias("node"), F.lit(edits).alias("edits"))

    own = F.concat("node", "letter")
    replaced = F.transform(F.filter("letters", lambda x: x > F.col("letter")), lambda x: state(F.concat("node", x), 1))
    dropped = F.when(F.col("letter") != F.col("after"), F.array(state(F.col("node"), 1)))
    unedited = F.concat(F.array(state(own, 0)), replaced, F.coalesce(dropped, F.array()))
    following = (F.when(F.col("at") > F.length("path"), F.array(F.struct("at", "node", "edits")))
                 .when((F.col("edits") == 0) & (F.col("letter") != ""), unedited)
                 .when((F.col("edits") == 1) & F.array_contains("letters", F.col("letter")), F.array(state(own, 1))))
    met = states.withColumns({"letter": letter, "after": after}).join(trie, "node", "left")
    return met.select("path", F.inline(following))


def _trie_pairs(words: DataFrame) -> DataFrame:
    path = F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path")
    paths = words.select(path)
    trie = stored(_trie(paths), "trie")
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    states = paths.select("path", _half(F.col("path")).alias("at")).select(
        "path", "at", F.substr("path", F.lit(1), F.col("at")).alias("node"), F.lit(0).alias("edits"))
    for level in range(1, longest - longest // 2 + 2):
        states = _advance(states, trie)
        if level % STORED_LEVELS == 0:
            states = stored(states, "frontier")
    pairs = states.where(F.col("at") > F.length("path"))

    def word(path: str) -> Column:
        letters = F.substr(path, F.lit(2))
        return F.when(F.startswith(path, F.lit("<")), F.reverse(letters)).otherwise(letters)

    return pairs.select(word("path").alias("a"), word("node").alias("b"))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, rest: a hash of each long word, and of it without each of its letters."""
    for batch in batches:
        for key, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            powers = np.multiply.accumulate(np.full(len(letters), _STEP))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters * letters + letters) * powers)])
            rest = np.unique(np.append(sums[:-1] + (sums[-1] - sums[1:]) * _BACK, sums[-1])).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rest), key)), pa.array(rest)], ["id", "rest"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of long words: they, or they without one letter, are equal."""
    keyed = words.select(F.xxhash64("word").alias("id"), "word")
    rests = keyed.mapInArrow(_shortened, "id bigint, rest bigint")
    other = rests.select(F.col("id").alias("other"), "rest")
    ids = rests.join(other, "rest").where("id < other").select("id", "other").distinct()
    both = ids.join(keyed.withColumnRenamed("word", "a"), "id").join(keyed.toDF("other", "b"), "other")
    return both.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """a, b: every ordered pair of ``words`` that differ by exactly one inserted, deleted or replaced letter."""
    size = F.length("word")
    pairs = _trie_pairs(words.where(size <= TRIE_LETTERS))
    long = words.where(size >= TRIE_LETTERS)
    if long.take(1):
        pairs = pairs.union(_long_pairs(long))
    return pairs.union(pairs.select("b", "a")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the last form that each word with a form leads to.

    Each form is at least MIN_RATIO times as frequent as the word before, so that chains have under 32 links and five
    joins, each doubling the links followed, reach their ends.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(5):
        onward = links.toDF("root", "next")
        moved = links.join(onward, "root", "left")
        if not moved.where("next IS NOT NULL").take(1):
            break
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "forms")
    return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n, root for every word of ``words`` (word, n; each word once).

    A word's form is its most frequent near word (ties: the first in code-point order), if that is at least MIN_RATIO
    times as frequent. ``root`` is the end of the chain of forms, the word itself where it has none.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).join(words.toDF("b", "b_n"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"),
                                                      F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    form_n = -F.col("best.col1")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= F.col("n") * MIN_RATIO, F.struct(F.col("best.b"), form_n.alias("n"))).alias("form"))
        .select("word", "n", "n_near", F.col("form.b").alias("form"), F.col("form.n").alias("form_n")), "variants")
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, a known share of which has lost a letter."""
    words = document_words(corpus_table(spark, folder, "documents"), typo_every=TYPO_EVERY)
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
