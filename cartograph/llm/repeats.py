"""Removal of long byte strings that stand more than once in a corpus, by a depth-limited radix sort.

Suffixes are told apart digit by digit, the most significant first, and no further than ``length`` bytes:
groups still together then are exactly the repeated strings. Suffixes that are alone in their group leave the
sort after each pass, so only repeated text reaches the deeper passes:

1. The first digit of the string at a position is the smallest hash among its ``GRAM`` -byte pieces. Equal
   strings have equal digits, and neighbouring positions mostly share one, so a run of some 80 positions is
   one row.
2. The next digit is the hash of all bytes that the run's strings cover. Runs equal in it are repeated whole.
3. Where runs agree in the first digit and not in the second, as at the edges of a repeated passage, one run of each
   kind is cut into blocks of ``BLOCK`` positions. Again there are two digits: the bytes that all strings of the
   block share, and those that any covers.
4. Blocks that differ only in the second are cut into positions, whose digit is the hash of the whole string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table, may_contain, stored, value_filter
from cartograph.llm.textscan import TextSlice, rolling_hashes, span_hashes, text_slices

LENGTH = 200
GRAM = 40
BLOCK = 8


def _anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` pieces the leftmost piece with the smallest hash, and that hash."""
    hashes = rolling_hashes(data, GRAM)
    n = len(hashes) - width + 1
    low = np.uint64(255)
    packed = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    packed[:len(hashes)] = (hashes & ~low) | (np.arange(len(hashes)) % width).astype(np.uint64)
    blocks = packed.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    before = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + n]
    left = (after & ~low) <= (before & ~low)
    at = np.arange(n)
    block = np.where(left, at, at + width - 1) // width * width
    best = np.where(left, after, before)
    return block + (best & low).astype(np.int64), best & ~low


def _runs(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: text, first start, number of starts, bytes to the anchor, two digits."""
    n = len(part.data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor, digit = _anchors(part.data, length - GRAM + 1)
    text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    valid = text[:n] == text[length - 1:]
    change = np.ones(n, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1]) | (text[1:n] != text[:n - 1])
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    keep = valid[starts]
    starts, ends = starts[keep], ends[keep]
    owner = text[starts]
    return (owner, starts - part.offsets[owner], ends - starts, anchor[starts] - starts, digit[starts].view(np.int64),
            span_hashes(part.data, starts, ends - 1 + length).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text; the first two tell rows apart, but for equal rows, which share all results."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The keyed ``rows`` whose text_hash may be in ``wanted``, found without a shuffle."""
    bits = rows.sparkSession.sparkContext.broadcast(value_filter(wanted, "text_hash"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(bits.value, batch.column(1).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)


ROW = ("doc_id", "text_hash", "start", "n", "lead")  # n strings from start on; their anchor is lead bytes further


def _mapped(rows: DataFrame, cut: Callable, kind: str) -> DataFrame:
    """Arrow batches of ``ROW`` and the two digits, from a function of a batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for take, column in cut(batch):
                keys = [batch.column(k).take(pa.array(take)) for k in (0, 1)]
                columns = [*(pa.array(c.astype(np.int32)) for c in column[:3]), *(pa.array(c.view(np.int64)) for c in column[3:])]
                yield pa.RecordBatch.from_arrays([*keys, *columns], [*ROW, "digit", "content"])

    return rows.mapInArrow(scan, f"doc_id {kind}, text_hash bigint, start int, n int, lead int, digit bigint, content bigint")


def _sorted(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose strings all stand elsewhere too, and one of each kind that has some strings in common with others.

    The counts by digit are written before they are joined: next to a plain table Spark can split the rows of a very
    frequent digit over several tasks, next to an aggregate it can't.
    """
    rows = stored(rows, name)
    digits = rows.groupBy("digit").agg(F.count(F.lit(1)).alias("_rows"), (F.min("content") != F.max("content")).alias("_mixed"))
    together = stored(rows.join(stored(digits.where("_rows > 1"), f"{name}-digits"), "digit"), f"{name}-together")
    place = F.struct("doc_id", "text_hash", "start")
    kinds = together.where("_mixed").groupBy("digit", "content").agg(F.count(F.lit(1)).alias("_equal"), F.min(place).alias("_first"))
    kinds = stored(kinds, f"{name}-kinds")
    mixed = stored(together.where("_mixed").join(kinds, ["digit", "content"]).withColumn("_split", place == F.col("_first")), f"{name}-mixed")
    whole = together.where("not _mixed").select(*ROW).union(mixed.where("_equal > 1").select(*ROW))
    return whole, mixed.where("_split").select(*ROW)


def _snippets(texts: DataFrame, runs: DataFrame, length: int, kind: str) -> DataFrame:
    """``ROW`` of each run with the bytes that its strings cover."""
    lists = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n", "lead")).alias("runs"))
    work = _joined(_only(texts, lists), lists, "inner").select("doc_id", "text_hash", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, runs = batch.column(2)[k].as_py().encode(), batch.column(3)[k].as_py()
                columns = [[run[c] for run in runs] for c in ROW[2:]]
                parts = [data[run["start"]:run["start"] + run["n"] - 1 + length] for run in runs]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(batch.column(c)[k], len(runs)) for c in (0, 1)), *(pa.array(c, pa.int32()) for c in columns), pa.array(parts, pa.binary())],
                    [*ROW, "bytes"])

    return stored(work.mapInArrow(cut, f"doc_id {kind}, text_hash bigint, start int, n int, lead int, bytes binary"), "snippets")


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Cut runs into blocks of starts whose distance to the anchor has the same quotient by ``BLOCK``."""
    start, n, lead = (batch.column(k).to_numpy().astype(np.int64) for k in (2, 3, 4))
    for part in text_slices(batch.column(5)):
        rows = np.arange(part.low, part.high)
        row = np.repeat(rows, n[rows])
        at = np.arange(len(row)) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows])
        block = (lead[row] - at) // BLOCK
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (block[1:] != block[:-1])))
        size = np.diff(np.append(first, len(row)))
        row, at, block = row[first], at[first], block[first]
        base = part.offsets[row - part.low]
        shared = base + lead[row] - block * BLOCK  # from the last start that a full block has to the first end
        yield row, [start[row] + at, size, lead[row] - at, span_hashes(part.data, shared, shared - BLOCK + 1 + length),
                    span_hashes(part.data, base + at, base + at + size - 1 + length)]


def _positions(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The single strings of blocks, which column 6 lists for each run."""
    for part in text_slices(batch.column(5)):
        hashes = rolling_hashes(part.data, length)
        for k in range(part.low, part.high):
            run = batch.column(2)[k].as_py()
            at = np.concatenate([np.arange(b["start"], b["start"] + b["n"]) for b in batch.column(6)[k].as_py()])
            found = hashes[part.offsets[k - part.low] + at - run]
            yield np.full(len(at), k), [at, np.ones_like(at), np.zeros_like(at), found, found]


def _repeated(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, text_hash, start and n: all starts of strings that stand elsewhere too."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        for part in text_slices(batch.column(2)):
            owner, *columns = _runs(part, length)
            yield owner + part.low, columns

    whole, split = _sorted(_mapped(texts, runs, kind), "runs")
    snippets = _snippets(texts, split, length, kind)
    blocks, edges = _sorted(_mapped(snippets, lambda batch: _blocks(batch, length), kind), "blocks")

    # The anchor, start + lead, names the run of a block within its text.
    anchor = (F.col("start") + F.col("lead")).alias("_anchor")
    lists = edges.groupBy("doc_id", "text_hash", anchor).agg(F.collect_list(F.struct("start", "n")).alias("blocks"))
    lists = lists.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("start") + F.col("lead") == F.col("_anchor"))
    work = snippets.join(lists, same).select(*ROW, "bytes", "blocks")
    places = stored(_mapped(work, lambda batch: _positions(batch, length), kind), "strings")
    strings = places.join(stored(places.groupBy("digit").count().where("count > 1"), "string-digits"), "digit")
    return whole.union(blocks).union(strings.select(*ROW)).drop("lead")


def _joined(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = lists.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return texts.join(lists, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), how)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) for every row.

    Removed is each UTF-8 byte covered by a string of ``length`` bytes that also starts at another place, in
    the same text or any other; strings never reach from one text into the next. n_spans counts the maximal
    removed stretches, and kept joins the rest, which may begin or end inside a character. A null text is
    empty; a shorter text than ``length`` is kept whole; a repeated row is another text.
    """
    texts = _keyed(docs)
    lists = _repeated(texts, length).groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                texts, starts, counts = (rows.column(k) for k in (1, 2, 3))
                out = []
                for k in range(rows.num_rows):
                    data = texts[k].as_py().encode()
                    if not starts[k].is_valid:
                        out.append((len(data), 0, 0, data))
                        continue
                    change = np.zeros(len(data) + 1, np.int32)
                    first = np.array(starts[k].as_py())
                    np.add.at(change, first, 1)
                    np.add.at(change, first + np.array(counts[k].as_py()) + length - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    out.append((len(data), int(gone.sum()), edges, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, zip(*out))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _joined(texts, lists, "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, with a digest of what is left."""
    return remove_repeats(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
