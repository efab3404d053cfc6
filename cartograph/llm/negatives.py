"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors meet all rows shard by shard. In a shard the rows are kept by dimension, those of most weight first, and scores are
accumulated over the leading ones; the last dimensions stay out as long as their norms bound what they could add. Rows
that cannot reach the threshold are passed over, the others' scores completed. An anchor's threshold is lowered until its
windows are full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions import top_k
from cartograph.llm.tables import corpus_table, stored

PER_ANCHOR = 5
LOW, HIGH = 80, 100  # negatives score at least and at most so many hundredths of the positive
SCALE = 256
MAX_SQUARES = float(1 << 53) / SCALE**2  # scores of shorter vectors are exact as doubles

SHARD_ROWS = 1 << 14
CHUNK_ANCHORS = 1 << 14
PAIRS = 1 << 22  # scored at a time
FIRST, LOWER = 0.5, 0.75  # first threshold as a share of the highest possible score, and the factor to the next


def scored_rows(vectors: DataFrame, label: Column | None = None) -> DataFrame:
    """vec_id, label, vector (whole numbers floor(256 x)) of the rows of ``vectors`` that can be compared.

    Rows without id, label or vector, with a component that is null or not finite, or longer than 3.7e5 take no part. Of
    several rows with one vec_id the one of smallest label and vector counts.
    """
    x = F.col("embedding").cast("array<double>")
    squares = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)  # null, NaN or infinite as any component
    label = F.col("label") if label is None else label
    valid = vectors.select("vec_id", label.cast("bigint").alias("label"), x.alias("x"), squares.alias("squares")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL").where(F.col("squares") < MAX_SQUARES - 1)
    whole = F.transform("x", lambda v: F.floor(v * SCALE).cast("int"))
    one = F.min(F.struct("label", whole.alias("vector"))).alias("row")
    return valid.groupBy("vec_id").agg(one).select("vec_id", "row.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _norms(x: np.ndarray) -> np.ndarray:
    """Norm of each row's components from every place on, rounded up a little."""
    squares = np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-9)


def _first_in_windows(anchor: np.ndarray, score: np.ndarray, low: np.ndarray, high: np.ndarray,
                      n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs, sorted by anchor and rank, are among the first ``n`` of a window, and which anchors have all full."""
    keep, full = np.zeros(len(anchor), bool), np.ones(len(low), bool)
    for k in range(low.shape[1]):
        inside = np.flatnonzero((score >= low[anchor, k]) & (score <= high[anchor, k]))
        counts = np.bincount(anchor[inside], minlength=len(low))
        rank = np.arange(len(inside)) - np.repeat(np.cumsum(counts) - counts, counts)
        keep[inside[rank < n]] = True
        full &= (counts >= n) | (low[:, k] > high[:, k])
    return keep, full


def _search(q: np.ndarray, x: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
            n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, row and score of the first ``n`` allowed rows in each anchor's windows; rows ascend by id."""
    order = np.argsort(-(q * q).sum(0), kind="stable")
    q, x = q[:, order], x[:, order]
    q_norm, x_norm = _norms(q), _norms(x)
    rest = q_norm.max(0, initial=0) * x_norm.max(0, initial=0)
    scores, used, width = np.zeros((len(q), len(x))), 0, q.shape[1]
    floor = low.min(1)
    todo = np.arange(len(q))
    threshold = np.minimum(high.max(1), q_norm[:, 0] * x_norm[:, 0].max(initial=0)) * FIRST
    while len(todo):
        t = np.maximum(threshold[todo], floor[todo])
        t[t < 1] = floor[todo][t < 1]
        needed = max(int(np.argmax(rest <= max(t.min(), 0) / 4)), used)
        scores[todo] += q[todo, used:needed] @ x[:, used:needed].T
        used = needed
        reach = scores[todo] + q_norm[todo, used, None] * x_norm[:, used] >= t[:, None]
        anchor, row = np.nonzero(reach & allowed[todo])
        score = scores[todo[anchor], row]
        if used < width:
            score = score + np.einsum("ij,ij->i", q[todo[anchor], used:], x[row, used:])
        best = np.lexsort((row, -score, anchor))
        best = best[score[best] >= t[anchor[best]]]
        anchor, row, score = anchor[best], row[best], score[best]
        keep, full = _first_in_windows(anchor, score, low[todo], high[todo], n)
        full |= t <= floor[todo]
        keep &= full[anchor]
        yield todo[anchor[keep]], row[keep], score[keep]
        todo = todo[~full]
        threshold *= LOWER


def _scan(same_label: bool, n: int):
    """A function that finds, for a group of anchors and a shard of rows, the first ``n`` rows of each window."""

    def scan(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (anchors, rows))
            q, x = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            q_ids, x_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            q_labels, x_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
            windows = max(anchors["low"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
            low, high = _matrix(anchors["low"], windows), _matrix(anchors["high"], windows)
            sizes = anchors["low"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            low[np.arange(windows) >= sizes[:, None]] = 1  # an empty window, from 1 to 0
            step = max(PAIRS // len(x), 1)
            for at in range(0, len(q), step):
                part = slice(at, at + step)
                allowed = (q_labels[part, None] == x_labels) == same_label
                allowed &= q_ids[part, None] != x_ids
                for a, r, s in _search(q[part], x, allowed, low[part], high[part], n):
                    found.append((q_ids[part][a], x_ids[r], s.astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "other_id", "score"), map(np.concatenate, zip(*found)))))

    return scan


def _matches(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, same_label: bool, n: int) -> DataFrame:
    """anchor_id, other_id, score: for every anchor and shard, the first ``n`` rows of each of the anchor's windows.

    Every shard of rows meets every chunk of anchors in one task; both are of bounded size.
    """
    shards, chunks = math.ceil(n_rows / SHARD_ROWS) or 1, math.ceil(n_anchors / CHUNK_ANCHORS) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))

    left = dealt(anchors, "chunk", chunks, "shard", shards).groupBy("shard", "chunk")
    right = dealt(rows, "shard", shards, "chunk", chunks).groupBy("shard", "chunk")
    return left.cogroup(right).applyInArrow(_scan(same_label, n), "anchor_id bigint, other_id bigint, score bigint")


def hard_negatives(rows: DataFrame, is_anchor: Column, per_anchor: int = PER_ANCHOR, low: int = LOW,
                   high: int = HIGH) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for the anchors among ``scored_rows``.

    Scores are inner products; higher ones come first, ties by smaller id. An anchor's positives are its first
    ``per_anchor`` other rows of its label. Each has the first ``per_anchor`` rows of other labels whose score lies between
    ``low`` and ``high`` hundredths of its own: none if its score is negative.
    """
    rows = stored(rows, "vectors")
    anchors = rows.where(is_anchor).select(*[F.col(c).alias(c) for c in rows.columns])
    n_rows, n_anchors = rows.count(), anchors.count()

    def bound(value: float) -> Column:
        return F.array(F.lit(value))

    open_anchors = anchors.withColumns({"low": bound(-math.inf), "high": bound(math.inf)})
    near = _matches(open_anchors, rows, n_anchors, n_rows, True, per_anchor)
    order = [F.col("score").desc(), F.col("other_id").asc()]
    lowest = F.call_function("div", F.col("score") * low + 99, F.lit(100))
    highest = F.call_function("div", F.col("score") * high, F.lit(100))
    positives = stored(top_k(near, ["anchor_id"], order, per_anchor).where("score >= 0").select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
        lowest.alias("low"), highest.alias("high")), "positives")

    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("low").cast("double").alias("low"), F.col("high").cast("double").alias("high"))).alias("w"))
    windows = windows.select("vec_id", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    others = _matches(anchors.join(windows, "vec_id"), rows, n_anchors, n_rows, False, per_anchor)
    fitting = positives.join(others, "anchor_id").where("score BETWEEN low AND high")
    return top_k(fitting, ["anchor_id", "positive_id"], order, per_anchor).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh row has the next label, as if mislabelled."""
    vectors = corpus_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(scored_rows(vectors, label), F.col("vec_id") % 100 == 0)
