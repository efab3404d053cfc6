"""Packing documents into token sequences of one length: concatenate, then cut.

Every document's token ids, closed by a separator id, are laid end to end, and the stream is cut every
``length`` ids. A document's place in the stream comes from two passes of prefix sums: each task counts
the ids before a document within the task, and the tasks' totals give the ids before each task. No row
moves between tasks, and only the last sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table, stored
from cartograph.llm.textscan import TextSlice, span_hashes, text_slices

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
KNOWN_PIECES = 2_000_000  # whose ids a worker keeps, about 80 MB
ENCODED_BYTES = 2 << 20  # of texts encoded together; a longer text is encoded alone
WORDS_TOGETHER = 500
SPACE_MARK = "\u0120"  # how byte-level vocabularies write a space
_CODES = np.arange(128)
_LETTER = np.isin(np.arange(256), [c for c in _CODES if chr(c).isalnum()])
_CLOSER = (np.arange(256) < 128) & ~_LETTER
_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_WIDE_SPACES = [int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in range(128, 0x3001) if chr(c).isspace()]
_encoders: dict[str, Encoder] = {}


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places begin, begin + 1, ... of each run of ``counts``, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begins - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Texts -> token ids, for a byte-level BPE tokenizer file.

    Such tokenizers never join bytes across a space that precedes a word, and most part words from punctuation. Texts are
    cut there, and each distinct piece is encoded once and remembered: ``keys`` are sorted hashes of pieces, whose ids are
    ``pool[begins:begins + counts]``. When KNOWN_PIECES are known, only those met again are kept.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        cutter = json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}
        self.parts_punctuation = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
        added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE_MARK)]] = True
        self.keys, self.begins = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.again = np.zeros(0, np.int64), np.zeros(0, bool)
        self.pool = np.zeros(0, "<u4")

    def _starts(self, part: TextSlice, raw: bytes) -> np.ndarray:
        """Where the pieces of all texts begin: before a space with a word behind it, and where a word has ended."""
        data, edges = part.data, part.offsets[:-1][np.diff(part.offsets) > 0]
        cut = np.zeros(len(data), bool)
        ahead = np.concatenate([data, np.full(3, 0x20, np.uint8)])
        spaces = np.flatnonzero(data == 0x20)
        after = ahead[spaces + 1]
        cut[spaces[_VISIBLE[after]]] = True
        wide = spaces[after >= 0x80]
        two = ahead[wide + 1].astype(np.int64) << 16 | ahead[wide + 2].astype(np.int64) << 8
        three = two | np.concatenate([ahead, [0x20]])[wide + 3]
        cut[wide[~np.isin(np.where(two < 0xE00000, two, three), _WIDE_SPACES)]] = True
        cut[edges - 1] = False  # what follows is another text
        if self.parts_punctuation:
            closers = np.flatnonzero(_CLOSER[data])
            last, before, first = data[closers - 1], data[closers - 2], data[closers - 3]
            latin = (before == 0xC3) & (last != 0x97) & (last != 0xB7) | (before == 0xC4) | (before == 0xC5)
            latin |= (first == 0xE1) & ((before == 0xBA) | (before == 0xBB))
            cut[closers[_LETTER[last] | latin & (last >= 0x80)]] = True
            lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
            cut[lines[_VISIBLE[data[lines - 1]] & _LETTER[data[lines + 1]]] + 1] = True
        for token in self.added.finditer(raw) if self.added else ():
            cut[token.start():token.end() + 1] = False
        cut[edges] = True
        return np.flatnonzero(cut)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all pieces, and how many each has."""
        coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ids = [c.ids for c in coded]
        return np.array([i for x in ids for i in x], "<u4"), [len(x) for x in ids]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The same for words with their leading spaces, in one go; the ids that open a word part them again."""
        ids, _ = self._encode(["".join(words)])
        starts = np.flatnonzero(self.opens_word[ids])
        return (ids, np.diff(starts, append=len(ids)).tolist()) if len(starts) == len(words) else self._encode(words)

    def _learn(self, keys: np.ndarray, places: np.ndarray, pieces: list[str]) -> None:
        """Remember new pieces; ``places`` are those of their keys among the known ones."""
        is_word = np.array([piece[0] == " " and piece[1:].split() == [piece[1:]] for piece in pieces], bool)
        order = np.concatenate([np.flatnonzero(is_word), np.flatnonzero(~is_word)])
        n_words, found, counts = int(is_word.sum()), [self.pool], []
        for first, stop, encode in ((0, n_words, self._encode_words), (n_words, len(order), self._encode)):
            for low in range(first, stop, WORDS_TOGETHER):
                ids, n = encode([pieces[i] for i in order[low:min(low + WORDS_TOGETHER, stop)]])
                found.append(ids)
                counts += n
        n = np.zeros(len(pieces), np.int64)
        n[order] = counts
        begins = np.zeros(len(pieces), np.int64)
        begins[order] = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate(found)
        self.keys, self.begins = np.insert(self.keys, places, keys), np.insert(self.begins, places, begins)
        self.counts, self.again = np.insert(self.counts, places, n), np.insert(self.again, places, False)

    def _forget(self) -> None:
        """Keep the pieces met again, or none if those are too many."""
        kept = self.again & (2 * np.count_nonzero(self.again) < KNOWN_PIECES)
        self.pool = self.pool[_spread(self.begins[kept], self.counts[kept])]
        self.keys, self.counts = self.keys[kept], self.counts[kept]
        self.begins, self.again = np.cumsum(self.counts) - self.counts, np.zeros(len(self.keys), bool)

    def __call__(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        if not len(part.data):
            return self.pool[:0], np.zeros(len(part.offsets) - 1, np.int64)
        raw = part.data.tobytes()
        starts = self._starts(part, raw)
        ends = np.append(starts[1:], len(raw))
        keys, first, which = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        self.again[at[~new]] = True
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(keys[new], at[new], [raw[a:b].decode() for a, b in spans])
            at += np.cumsum(new) - new
        counts = self.counts[at][which]
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, part.offsets)]
        return self.pool[_spread(self.begins[at][which], counts)], np.diff(before)


def _encoder(path: str) -> Encoder:
    """The encoder of this worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenize(docs: DataFrame, tokenizer_path: str, separator_id: int = SEPARATOR_ID) -> DataFrame:
    """Token ids of each document with the separator at the end.

    Returns doc_id, ids (binary, little-endian 32-bit), n_tokens, and the place of the row: ``part`` (the
    task) and ``before`` (ids before it in the task). A null or empty text has the separator alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(batch.column(1), ENCODED_BYTES):
                ids, counts = encoder(texts)
                ids = np.insert(ids, np.cumsum(counts), separator_id)
                counts += 1
                ends = np.cumsum(counts)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                rows = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.low, len(counts)), rows, pa.array(counts),
                     pa.array(np.full(len(counts), part, np.int32)), pa.array(before + ends - counts)],
                    ["doc_id", "ids", "n_tokens", "part", "before"])
                before += int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(
        encode, f"doc_id {id_type}, ids binary, n_tokens bigint, part int, before bigint")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
         separator_id: int = SEPARATOR_ID) -> DataFrame:
    """Pieces of documents in sequences of ``length`` token ids; every id lies in exactly one piece.

    Returns doc_id, start (the document's ids before the piece), length, ids (binary, little-endian 32-bit),
    doc_tokens, sequence_id and offset (the piece's place in its sequence). Sequence ids count from 0 without
    gaps and all sequences but the last are full. Null and empty texts are one separator; repeated rows are
    packed each; an empty table gives no rows.
    """
    tokens = stored(tokenize(docs, tokenizer_path, separator_id), "tokens")
    # One row for each task that wrote tokens: 12 bytes each, a few MB for a million tasks.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    begin = F.col("base") + F.col("before")
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", "ids", "n_tokens", begin.alias("begin"))
    first, last = (F.floor(x / length) for x in (F.col("begin"), F.col("begin") + F.col("n_tokens") - 1))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("begin"), F.lit(0).cast("bigint"))
        stop = F.least((sequence + 1) * length - F.col("begin"), F.col("n_tokens"))
        return F.struct(
            start.alias("start"), (stop - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            F.col("n_tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
            (F.col("begin") + start - sequence * length).alias("offset"))

    return placed.select("doc_id", F.inline(F.transform(F.sequence(first, last), piece)))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(corpus_table(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
