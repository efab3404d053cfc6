"""Language of whole texts by a small convolutional network over bytes.

Filters two, three and four bytes wide pass over windows of a fixed length; the largest response of each filter
in a window goes to a softmax over the languages, and a text has the mean probabilities of its windows. The
network is trained in numpy on a bounded sample of labelled texts and then runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table
from cartograph.llm.textscan import BYTE_KIND, KINDS, SPACE_KIND, text_slices

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2,) * 8 + (3,) * 12 + (4,) * 12  # of the filters, in bytes
SAMPLE_TEXTS = 1500  # labelled texts for each language, about
EPOCHS = 12
_TAPS = 4
_AT_ONCE = 128  # windows whose responses are held together: 4 MB


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte kinds of all texts in windows, a text's last one filled with spaces, and each text's first window."""
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum((sizes + _TAPS - 1) // WINDOW + 1)])
    out = np.full(int(first[-1]) * WINDOW + _TAPS, SPACE_KIND, np.uint8)
    kinds = BYTE_KIND[data]
    for at, low, size in zip(first[:-1] * WINDOW, offsets[:-1], sizes):
        out[at:at + size] = kinds[low:low + size]
    return out, first


@dataclass
class Network:
    """``filters`` by tap, byte kind and filter; ``weights`` and ``bias`` of the softmax over ``languages``."""

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        a, b, c, d = self.filters  # responses to pairs of neighbouring bytes: two lookups in place of four
        self._pairs = [(x[:, None] + y[None]).reshape(KINDS * KINDS, -1) for x, y in ((a, b), (c, d))]

    def __reduce__(self):
        return Network, (self.languages, self.filters, self.weights, self.bias)

    def responses(self, kinds: np.ndarray) -> np.ndarray:
        """Response of every filter at every place but the last ``_TAPS``, by window, place and filter."""
        pairs = kinds[:-1].astype(np.int64) * KINDS + kinds[1:]
        n = len(kinds) - _TAPS
        out = self._pairs[0].take(pairs[:n], axis=0)
        out += self._pairs[1].take(pairs[2:n + 2], axis=0)
        return out.reshape(-1, WINDOW, out.shape[1])

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean of the window probabilities of each text, by language; windows count by their bytes."""
        kinds, first = _windows(data, offsets)
        pooled = np.empty((first[-1], self.filters.shape[2]), np.float32)
        for low in range(0, int(first[-1]), _AT_ONCE):
            high = min(low + _AT_ONCE, int(first[-1]))
            found = self.responses(kinds[low * WINDOW:high * WINDOW + _TAPS])
            while found.shape[1] > 1:
                half = found.shape[1] // 2
                found = np.maximum(found[:, :half], found[:, half:])
            pooled[low:high] = found[:, 0]
        each = softmax(np.maximum(pooled, 0) @ self.weights + self.bias)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        begin = (np.arange(first[-1]) - first[text]) * WINDOW
        size = np.clip(np.diff(offsets)[text] - begin, 1e-3, WINDOW)
        sums = np.add.reduceat(each * size[:, None], first[:-1])
        return sums / sums.sum(1, keepdims=True)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fit the network to labelled texts by Adam; the gradient of a filter flows through its largest response."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    kinds = np.full((len(texts), WINDOW + _TAPS), SPACE_KIND, np.uint8)
    for row, text in zip(kinds, texts):
        row[:min(len(text), WINDOW)] = BYTE_KIND[np.frombuffer(text[:WINDOW], np.uint8)]
    target = np.searchsorted(languages, labels)
    used = (np.arange(_TAPS)[:, None] < np.array(WIDTHS)).astype(np.float32)[:, None]
    n = len(WIDTHS)
    values = [rng.normal(0, 0.3, (_TAPS, KINDS, n)).astype(np.float32) * used,
              rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    moments, step = [[np.zeros_like(v), np.zeros_like(v)] for v in values], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 64)):
            net, rows, step = Network(languages, *values), np.arange(len(batch)), step + 1
            found = np.stack([net.responses(k)[0] for k in kinds[batch]])
            at = found.argmax(1)
            pooled = np.take_along_axis(found, at[:, None], 1)[:, 0]
            active = np.maximum(pooled, 0)
            error = softmax(active @ values[1] + values[2])
            error[rows, target[batch]] -= 1
            error /= len(batch)
            back = (error @ values[1].T) * (pooled > 0)
            slopes = [np.zeros_like(values[0]), active.T @ error, error.sum(0)]
            for tap in range(_TAPS):
                np.add.at(slopes[0][tap], (kinds[batch][rows[:, None], at + tap], np.arange(n)[None]), back)
            slopes[0] *= used
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, *values)


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network | None:
    """Train on ``labelled`` (doc_id, text, lang): one window of about ``sample_texts`` texts for each language.

    Rows without a language or letters don't count; None if no row is left. The sample goes by a hash of
    doc_id and text, so the same table always gives the same network.
    """
    labelled = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    parts = labelled.select(draw.alias("draw"), "lang", F.col("text").substr(place, F.lit(WINDOW)).alias("part"))
    # One row for each language, as many as the network has outputs.
    chosen = parts.join(F.broadcast(counts), F.col("lang") == F.col("_lang")).where(F.col("draw") < F.lit(float(sample_texts << 40)) / F.col("_n"))
    rows = chosen.select("draw", "lang", "part").toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending"), ("part", "ascending")])
    if not rows.num_rows:
        return None
    return train([x.encode() for x in rows["part"].to_pylist()], rows["lang"].to_pylist())


def predict_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add lang_pred and score (its probability) to every row of ``docs``, from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` with score 0, and so do all without a network. Columns
    named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    text_at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).fill_null("")
            for part in text_slices(texts):
                found, score = [UNKNOWN] * (part.high - part.low), np.zeros(part.high - part.low)
                if network:
                    each = network.probabilities(part.data, part.offsets)
                    best = each.argmax(1)
                    latin = np.add.reduceat(np.append(BYTE_KIND[part.data] < 26, False), part.offsets[:-1], dtype=np.int64) * (np.diff(part.offsets) > 0)
                    for k, lang in enumerate(best):
                        if latin[k] or any(map(str.isalpha, texts[part.low + k].as_py())):
                            found[k], score[k] = network.languages[lang], min(each[k, lang], 1)
                rows = batch.slice(part.low, part.high - part.low)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string()), pa.array(score)],
                                                 [*batch.schema.names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; those held out of training tell the accuracy."""
    docs = corpus_table(spark, folder, "documents")
    network = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return predict_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network).drop("text")
