"""Corpus operators against brute force, on small made-up texts with nulls, repeats and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cartograph.llm import decontaminate, language, licenses, neardup, packing, privacy, repeats, shards, urls

SCHEMA = "doc_id bigint, text string, lang string, n_words string, _key int"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "ré") for b in ("na", "lo", "su", "ti", "ß", "x1")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "two words", _text(rng, 40_000)] + [_text(rng, rng.randrange(5, 300)) for _ in range(40)]
    texts += [texts[9], texts[9] + " end", texts[10].upper(), texts[11] + "\n" + texts[12], "a" * 5000, texts[13] + "\n" + texts[13]]
    ids = [None, *range(len(texts) - 1)]
    out = [(i, t, ("en", "de", None)[k % 3], "x", 1) for k, (i, t) in enumerate(zip(ids, texts))]
    return out + [out[20], out[20]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = sorted(packing.pack(docs, path, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert [r.sequence_id * 64 + r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    found = Counter()
    for piece in pieces:
        if piece.start == 0:
            ids = b""
        ids += piece.ids
        if piece.start + piece.length == piece.doc_tokens:
            found[piece.doc_id, ids] += 1
    encode = Tokenizer.from_file(path).encode
    assert found == Counter((r[0], b"".join(i.to_bytes(4, "little") for i in [*encode(r[1] or "", add_special_tokens=False).ids, 0])) for r in rows)


def test_token_ids_of_mixed_texts(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder, rng = Tokenizer.from_file(path), packing.Encoder(path), random.Random(5)
    monkeypatch.setattr(packing, "KNOWN_PIECES", 3000)  # so that pieces are forgotten on the way
    # Made up for the test: letters, marks, spaces and special tokens in any order.
    parts = ["a", "B", "é", "×", "ạ", "ж", "日", "9", "²", "\u0301", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u2003", "\u3000", "“", "—", ".", ",",
             "'s", "'", "_", "\x85", "\x1c", "\r\n", "<|endoftext|>", "|>", " word", " x"]
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)]
        part, = packing.text_slices(pa.array(texts))
        ids, counts = encoder(part)
        expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
        assert (ids.tolist(), counts.tolist()) == ([i for x in expected for i in x], [len(x) for x in expected])
    assert len(encoder.keys) <= 3000


def test_punctuation_reuses_the_ids_of_its_word():
    import pyarrow as pa

    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" word, word. word", " word. word, word"):
        part, = packing.text_slices(pa.array([text]))
        encoder(part)
    assert len(encoder.keys) == 3


def test_contaminated_words(spark, docs, rows):
    long = rows[6][1].split()
    items = [("a", " ".join(long[3:18]).upper()), ("b", "two, words"), ("c", None), ("d", "not in any text"), (None, "one")]
    windows = {}
    for name, text in items:
        words = _lower_words(text)
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).update({name} - {None})
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, names = _lower_words(text), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= own
        expected.append((doc_id, len(words), len(hit), tuple(sorted(names))))
    found = decontaminate.benchmark_words(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()) == Counter(expected)


def test_removed_repeats(docs, rows):
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[k:k + 60] for t in texts for k in range(len(t) - 59))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 59):
            if count[text[k:k + 60]] > 1:
                gone[k:k + 60] = b"\1" * 60
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected[doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, 60).collect()) == expected


def test_near_duplicate_groups(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    smallest = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    expected = Counter((row[0], len(s), smallest[r], row[0] == smallest[r]) for row, s, r in zip(rows, sets, root))
    assert Counter(map(tuple, neardup.near_duplicates(docs).collect())) == expected


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Each text is similar to the next of its chain only, so no hub links them all."""
    monkeypatch.setattr(neardup, "SMALL_BUCKET", 1)
    rng = random.Random(8)
    rows = []
    for chain in range(3):
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        rows += [(100 * chain + k, " ".join(words[10 * k:10 * k + 100])) for k in range(30)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i // 100 * 100) for i, _ in rows}


def test_near_duplicates_among_many_short_texts(spark):
    """Thousands of short texts are scanned at once, and the last of each scan counts like the others."""
    rows = [(i, f"only text {i} says {i}") for i in range(9000)]
    rows[4095] = (4095, rows[7][1])
    rows[8191] = (8191, "")
    found = {r.doc_id: r for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert (found[4095].n_shingles, found[4095].component_id, found[8191].n_shingles) == (1, 7, 0)
    assert [i for i, r in found.items() if not r.kept] == [4095]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"en": ["the", "with", "shall", "this", "which"], "de": ["der", "nicht", "schön", "und", "ich"]}
    rows = [(k, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for k in range(200) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, None), (2, "12 !?", None)], docs.schema)
    found = language.predict_languages(docs.where("doc_id >= 100").union(odd), language.fit_languages(docs.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.predict_languages(odd, None).collect()} == {"und"}


def test_documents_stay_where_no_language_is_labelled(spark):
    rows = [(1, "some plain words", None), (2, "été", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:2]


def test_personal_data_and_its_removal(spark):
    # All addresses, numbers and keys are made up for the test.
    text = "é a.b@c.example.org, 10.0.0.255 10.0.0.256 x 4111-1111-1111-1111 y 4111-1111-1111-1112 z +1 (555) 010-9999 @x a@b"
    spans = [(privacy.KINDS[k], text[a:b]) for k, a, b in privacy.known_spans(text)]
    assert spans == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (555) 010-9999")]
    keys = [(k, f'token = "{hashlib.sha1(bytes([k])).hexdigest()}" item 12345678{k:02}') for k in range(40)]
    docs = spark.createDataFrame([*keys, (98, text), (99, None)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert clean[3] == 'token = "<SECRET>" item 1234567803' and clean[99] is None
    assert clean[98] == "é <EMAIL>, <IP> 10.0.0.256 x <CARD> y 4111-1111-1111-1112 z <PHONE> @x a@b"


def test_license_phrases_and_misspelled_notices(spark):
    texts = ["CC BY-NC 4.0, all rights\nreserved.", "Licensed under the Apache Lisense", "released under the BSD license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    assert [tuple(p) for p in found[0].phrases] == [("cc-by", 0), ("reserved", 5)]
    assert [(n.label, n.start, n.end) for n in found[1].notices] == [("apache", 0, 33)]
    assert not any(found[k].phrases or found[k].notices for k in (2, 3, 4))


def test_shards_are_even_and_reproducible(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = [sorted(map(tuple, shards.document_shards(spark, str(tmp_path), 7).collect()), key=str) for _ in range(2)]
    assert found[0] == found[1]
    slots = {}
    for row in found[0]:
        slots.setdefault(row[4], []).append(row[5])
    sizes = [len(x) for x in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert Counter(r[2] for r in found[0]) == Counter(zlib.crc32((r.text or "").encode()) for r in docs.collect())


def test_url_rules_and_model(spark):
    rows = [(k, f"http://{'good' if k % 2 else 'spam'}{k}.example.{'com' if k % 2 else 'net'}/{'de' if k % 2 else 'es'}/{k}") for k in range(60)]
    rows += [(100, None), (101, "no address"), (102, "HTTP://Example.COM/en/x?y"), (103, "http://good7.example.org/de/1"),
             (104, "http://spam8.example.org/es/1"), (104, "http://spam8.example.org/es/1"), (105, "http://notexample.com")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    assert (by_id[102].host, by_id[102].path, by_id[102].rule, by_id[102].verdict) == ("example.com", "/en/x", "example.com/en/", "block")
    assert (by_id[1].rule, by_id[0].rule, by_id[105].rule, by_id[100].host) == ("com/", "net/es/", None, "")
    assert (by_id[103].verdict, by_id[104].verdict) == ("allow", "block")


def test_url_model_matches_a_plain_count(spark):
    """Ratios and scores against a recursion over plain counts; the addresses are made up for the test."""
    rows = [("http://a.com/x", "allow", 2), ("http://b.com/\U0001F600y", "allow", 1), ("http://a.net/es/x", "block", 3), ("zz\nz", None, 1), ("", None, 1)]
    table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id long, url string, verdict string, n long")
    model = urls.character_model(table)
    grams = {url: [(urls.START * urls.CONTEXT + url)[i:i + urls.CONTEXT + 1] for i in range(len(url))] for url, _, _ in rows}
    kinds = len({g[-1] for found in grams.values() for g in found})

    def share(gram, verdict):
        if not gram:
            return 1 / kinds
        each = [(g, n) for url, v, n in rows if v == verdict for g in grams[url]]
        ends = sum(n for g, n in each if g.endswith(gram))
        contexts = sum(n for g, n in each if g[:-1].endswith(gram[:-1]))
        return (ends + urls.SMOOTHING * share(gram[1:], verdict)) / (contexts + urls.SMOOTHING)

    ratio = {g: math.log(share(g, "allow") / share(g, "block")) for found in grams.values() for g in found}
    assert {r.gram: r.ratio for r in model.collect()} == pytest.approx(ratio)
    expected = {k: sum(map(ratio.get, grams[r[0]])) / len(r[0]) for k, r in enumerate(rows) if r[0]}
    assert {r.id: r.score for r in urls.url_scores(table, model).collect()} == pytest.approx(expected)


def test_pages_keep_columns_of_any_name(spark):
    rows = [(1, "http://a.com/", 5, 6, 7, 8), (2, None, 5, 6, 7, 8)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, _url int, id int, gram int, held_out int")).collect()
    assert sorted((tuple(r)[:6] for r in found), key=lambda r: r[0]) == rows


def test_very_long_address(spark):
    rows = [(1, "http://a.com/" + "ab?c" * 25_000), (2, "http://b.net/es/" + "x" * 100_000), (3, "ftp://" + "é/" * 50_000)]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [found[k].verdict for k in (1, 2)] == ["allow", "block"] and found[3].score is not None
