"""License notices in texts: exact phrases, and known notices with a few misspellings.

A notice with at most k edits, cut into k + 1 pieces, leaves one piece intact. So the pieces are searched exactly,
which is fast over whole texts, and only around such a seed is the notice matched with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table
from cartograph.llm.textscan import LOWER, TextSlice, Words, text_slices, window_hashes

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices by label, in lower case.
NOTICES = {
    "all rights reserved": "reserved",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "gnu general public license": "gpl",
    "licensed under the apache license": "apache",
    "mozilla public license": "mpl",
    "permission is hereby granted, free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released under the mit license": "mit",
}
LETTERS_PER_EDIT = 12  # one edit is allowed for each so many letters of a notice


def _phrase_keys() -> list[tuple[int, np.uint64, str]]:
    parts = next(text_slices(pa.array(list(PHRASES))))
    words, values = parts.lower_words()
    return [(int(n), window_hashes(values[low:low + n], int(n))[0], label)
            for low, n, label in zip(words.first, words.counts, PHRASES.values())]


@lru_cache
def _seeds() -> list[tuple[str, int, list[tuple[int, bytes]]]]:
    """For each notice: the notice, its allowed edits, and its pieces with their places."""
    out = []
    for notice in NOTICES:
        edits = len(notice) // LETTERS_PER_EDIT
        cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
        out.append((notice, edits, [(low, notice[low:high].encode()) for low, high in zip(cuts, cuts[1:])]))
    return out


@lru_cache(maxsize=10_000)
def _best_match(notice: str, edits: int, near: bytes) -> tuple[int, int, int] | None:
    """Start, end and edits of the notice's best match in a few bytes of text."""
    found = regex.search(rb"(?:%s){e<=%d}" % (regex.escape(notice.encode(), special_only=True), edits), near, regex.BESTMATCH)
    return (*found.span(), sum(found.fuzzy_counts)) if found else None


def _notices(part: TextSlice, lower: bytes) -> list[tuple[int, str, int, int, float]]:
    """text, label, start, end (bytes of the text) and similarity of every notice, by text and place."""
    found = {}
    for notice, edits, pieces in _seeds():
        starts = set()
        for place, piece in pieces:
            at = lower.find(piece)
            while at >= 0:
                starts.add(at - place)
                at = lower.find(piece, at + 1)
        for start in sorted(starts):
            text = int(np.searchsorted(part.offsets, max(start, 0) + len(notice) // 2, "right")) - 1
            text = min(text, len(part.offsets) - 2)
            low, high = int(part.offsets[text]), int(part.offsets[text + 1])
            begin = max(start - edits, low)
            match = _best_match(notice, edits, lower[begin:min(start + len(notice) + edits, high)])
            if match:
                place = (text, NOTICES[notice], begin + match[0] - low, begin + match[1] - low)
                found[place] = max(found.get(place, 0), 1 - match[2] / len(notice))
    return [(*place, similarity) for place, similarity in sorted(found.items())]


def _phrases(words: Words, values: np.ndarray, keys: list[tuple[int, np.uint64, str]]) -> list[tuple[int, str, int]]:
    """text, label and number of the first word of every exact phrase, by text and place."""
    text, out = words.text, []
    for n, key, label in keys:
        at = np.flatnonzero(window_hashes(values, n) == key)
        at = at[text[at] == text[at + n - 1]]
        out += zip(text[at].tolist(), [label] * len(at), (at - words.first[text[at]]).tolist())
    return sorted(out, key=lambda row: (row[0], row[2], row[1]))


def license_notices(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, phrases and notices for every row.

    phrases: label and word (its number, from 0) of each exact phrase of ``PHRASES``. notices: label, start and end
    (bytes of the UTF-8 text) and similarity of each of ``NOTICES``, whose edits it allows. Both ignore the case of
    A-Z. Words are runs of letters, digits and characters outside ASCII. Null and empty texts have none of them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    phrase = pa.struct([("label", pa.string()), ("word", pa.int64())])
    notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _phrase_keys()
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words, values = part.lower_words()
                n = part.high - part.low
                phrases, notices = [[] for _ in range(n)], [[] for _ in range(n)]
                for text, *row in _phrases(words, values, keys):
                    phrases[text].append(dict(zip(("label", "word"), row)))
                for text, *row in _notices(part, LOWER[part.data].tobytes()):
                    notices[text].append(dict(zip(("label", "start", "end", "similarity"), row)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.low, n), pa.array(words.counts.astype(np.int64)),
                     pa.array(phrases, pa.list_(phrase)), pa.array(notices, pa.list_(notice))],
                    ["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(
        find, f"doc_id {kind}, n_words bigint, phrases array<struct<label: string, word: bigint>>, "
              "notices array<struct<label: string, start: bigint, end: bigint, similarity: double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, where its exact phrases stand, and how well the best notice matches."""
    found = license_notices(corpus_table(spark, folder, "documents"))
    words, exact = F.col("phrases.word"), F.col("phrases.label")

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    score = F.when(F.size(words) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size(words).cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
                        F.array_max(words).alias("last_word"), listed(exact).alias("base_labels"),
                        listed(F.concat(exact, F.col("notices.label"))).alias("labels"), score.alias("score"))
