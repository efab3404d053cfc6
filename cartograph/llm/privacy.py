"""Personal data in texts: exact patterns, and a span classifier learned from weak labelers.

E-mail and IP addresses, card and phone numbers have patterns. Other character strings may identify someone too,
such as access keys and account numbers. For these, labelers look at the string (pattern), at the words before it
(gazetteers) and at the punctuation around it (context); each votes for or against, or abstains. Spark counts how
often each combination of votes and features occurs in the corpus. From these counts, expectation-maximisation
estimates how reliable each labeler is, and a logistic classifier learns the resulting labels. There are at most
``2 ** len(FEATURES)`` combinations, for a corpus of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_STRING = re.compile(r"[A-Za-z0-9]{8,}")
_BEFORE = 24  # characters that gazetteers and context look at

# Words that announce an identifying string, and words that announce a harmless number or name.
_PRIVATE_WORDS = re.compile(r"token|secret|passw|passphrase|pwd|api.?key|private.?key|access.?key|credential|bearer"
                            r"|account|iban|passport|ssn|kennwort|contrase|mot de passe", re.I)
_PUBLIC_WORDS = re.compile(r"version|isbn|issn|doi|commit|revision|build|sha1|sha256|md5|checksum|http|www|figure|page", re.I)

# What is looked at in a string, one bit each; the labelers below vote by them.
FEATURES = ("private word", "public word", "assigned", "quoted", "hexadecimal", "letters and digits mixed",
            "only digits", "16 characters", "32 characters", "both cases")
_WORD, _PUBLIC, _ASSIGNED, _QUOTED, _HEX, _MIXED, _DIGITS, _LONG, _VERY_LONG, _CASES = (1 << k for k in range(len(FEATURES)))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with a domain after it and, since the last match, a local part before it; linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and place, kind as an index of ``KINDS``; patterns match leftmost, without overlap."""
    out = [(0, *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return out


def other_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(features, start, end) of strings of eight or more letters and digits, some of them digits, outside known spans."""
    if not _DIGIT.search(text):
        return []
    taken, k, out = sorted(span[1:] for span in known), 0, []
    for m in _STRING.finditer(text):
        start, end = m.span()
        found = m[0]
        if not _DIGIT.search(found):
            continue
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        before = text[max(0, start - _BEFORE):start]
        bare = before.rstrip("\"'` ")
        out.append((
            _WORD * bool(_PRIVATE_WORDS.search(before)) + _PUBLIC * bool(_PUBLIC_WORDS.search(before))
            + _ASSIGNED * bare.endswith(("=", ":")) + _QUOTED * before.endswith(("\"", "'", "`"))
            + _HEX * (not found.lower().strip("0123456789abcdef")) + _MIXED * (not found.isdigit()) + _DIGITS * found.isdigit()
            + _LONG * (len(found) >= 16) + _VERY_LONG * (len(found) >= 32) + _CASES * (found != found.lower() and found != found.upper()),
            start, end))
    return out


def labeler_votes(features: np.ndarray) -> np.ndarray:
    """Votes of the labelers for each combination of features: 1 for personal, 0 against, -1 abstains."""
    on = lambda bits: features & bits == bits
    return np.stack([
        np.where(on(_MIXED | _LONG), 1, np.where(on(_DIGITS), 0, -1)),  # pattern: long, with letters and digits
        np.where(on(_HEX | _MIXED | _VERY_LONG), 1, np.where(~on(_LONG), 0, -1)),  # pattern: a key's length
        np.where(on(_WORD), 1, np.where(on(_PUBLIC), 0, -1)),  # gazetteers
        np.where(on(_ASSIGNED), 1, 0),  # context: a value is assigned
        np.where(on(_QUOTED), 1, -1),  # context: in quotation marks
    ], 1)


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being personal for each row of ``votes`` that occurs ``counts`` times, by expectation-maximisation.

    Labelers are taken as independent given the truth, each with its own rates of votes for either truth. The
    rates start from the majority and keep a few imagined correct votes, so that labelers stay better than chance.
    """
    voted = votes >= 0
    personal = ((votes == 1).sum(1) + 0.5) / (voted.sum(1) + 1.0)
    personal = np.where(personal > 0.5, 0.9, 0.1)
    prior = np.array([[2.0, 8.0], [8.0, 2.0]])  # by vote against or for, and truth: other or personal
    for _ in range(rounds):
        weight = np.stack([(1 - personal) * counts, personal * counts])
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(share[1] / share[0]) + np.zeros(len(votes))
        for k in range(votes.shape[1]):
            says = [(weight * (votes[:, k] == v)).sum(1) for v in (0, 1)]
            rate = np.stack([says[0] + prior[1], says[1] + prior[0]])
            rate /= rate.sum(0)
            score += np.where(voted[:, k], np.log(rate[votes[:, k], 1] / rate[votes[:, k], 0]), 0)
        personal = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    return personal


def train_classifier(features: np.ndarray, personal: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Weights of a logistic classifier over the features and a constant, fitted to estimated labels."""
    x = np.append(features[:, None] >> np.arange(len(FEATURES)) & 1, np.ones((len(features), 1)), 1).astype(float)
    share, weights = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(len(FEATURES) + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ weights)) - personal
        weights -= 2.0 * (x.T @ (error * share) + 1e-4 * weights)
    return weights


def learn_secrets(docs: DataFrame) -> np.ndarray:
    """For each combination of features, whether a string with it is personal; learned from all of ``docs``."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << len(FEATURES), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for features, _, _ in other_strings(text, known_spans(text)):
                    counts[features] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["features", "n"])

    found = docs.select("text").where("text is not null").mapInArrow(look, "features bigint, n bigint")
    table = found.groupBy("features").agg(F.sum("n").alias("n")).orderBy("features").toArrow()
    features, counts = (table[c].to_numpy() for c in ("features", "n"))
    if not len(features):
        return np.zeros(1 << len(FEATURES), bool)
    weights = train_classifier(features, estimate_labels(labeler_votes(features), counts), counts)
    every = np.arange(1 << len(FEATURES))
    return (every[:, None] >> np.arange(len(FEATURES)) & 1) @ weights[:-1] + weights[-1] > 0


def find_spans(text: str, secrets: np.ndarray) -> list[tuple[int, int, int]]:
    """Known spans of ``text``, then the strings that the learned ``secrets`` call personal."""
    known = known_spans(text)
    return known + [(4, start, end) for features, start, end in other_strings(text, known) if secrets[features]]


def personal_spans(docs: DataFrame, secrets: np.ndarray | None = None) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end; code points, end exclusive) for every row, by kind and place.

    The classifier is learned from ``docs`` unless given. Null and empty texts have no spans.
    """
    secrets = learn_secrets(docs) if secrets is None else secrets
    row = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(KINDS[k], start, end) for k, start, end in find_spans(text or "", secrets)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(row))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact(docs: DataFrame, secrets: np.ndarray | None = None) -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind in angle brackets; overlapping spans by one."""
    secrets = learn_secrets(docs) if secrets is None else secrets
    text_at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        spans = sorted((start, end, kind) for kind, start, end in find_spans(text or "", secrets))
        if not spans:
            return text
        out, last = [], 0
        for start, end, kind in spans:
            if start >= last:
                out += [text[last:start], f"<{KINDS[kind].upper()}>"]
            last = max(last, end)
        return "".join([*out, text[last:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(clean, batch.column(text_at).to_pylist()), batch.schema.field(text_at).type)
            yield batch.set_column(text_at, batch.schema.field(text_at), texts)

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in every document, a digest of the pattern spans, and all spans as text."""
    found = personal_spans(corpus_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != KINDS[4])
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
