"""Spelling variants, main texts and hard negatives against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cartograph.llm import negatives, spelling, webtext


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def word_counts() -> dict[str, int]:
    rng = random.Random(3)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    base += ["a" * n for n in (6, 7, 9, 47, 48, 49, 50, 300, 301)] + ["ab" * 24, "ab" * 24 + "c", "xb" + "ab" * 23, "é" * 60 + "b", "é" * 60 + "c"]
    return {w: rng.choice((1, 2, 5, 25, 130, 700)) for w in base}


def test_variants_equal_comparing_all_words(spark, word_counts):
    words = spark.createDataFrame(list(word_counts.items()), "word string, n bigint").repartition(3)
    want = {}
    for word, n in word_counts.items():
        near = sorted((-word_counts[w], w) for w in word_counts if w != word and _near(word, w))
        formed = near and -near[0][0] >= 5 * n
        want[word] = (n, len(near), near[0][1] if formed else None, -near[0][0] if formed else None)
    found = {r.word: r for r in spelling.spelling_variants(words).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in found.items()} == want
    for word, row in found.items():
        while want[word][2]:
            word = want[word][2]
        assert row.root == word


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_are_counted_after_a_letter_is_lost(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(("Études", "ÉTUDES", "Grammar", "grammar", "short", "x2Letters", "ab×cdefg")) for _ in range(80)) for _ in range(40)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(99, None, 1), (None, "", 1)]
    counts = Counter()
    for key, text, _ in rows:
        letters = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        for run in letters.split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{key}:{run}".encode())
            if mark % 7 == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            counts[run] += 1
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id bigint, text string, word int"), typo_every=7).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}


TEXTS = ["A sentence of some length, as in any article.", "Short one.", "Words", "More to read: three & four <five>."]
LINKS = ["Home", "News", "About us", "Next page"]


@pytest.fixture(scope="module")
def field():
    pages = [(webtext.page_blocks(p), flags) for p, flags in webtext.labelled_pages(TEXTS, LINKS, 800)]
    return webtext.fit_field(pages)


def test_layouts_label_every_block():
    for page, flags in webtext.labelled_pages(TEXTS, LINKS, 300, seed=1):
        assert len(webtext.page_blocks(page)) == len(flags)


def test_held_out_layouts_are_told_apart(field):
    right = total = 0
    for page, flags in webtext.labelled_pages(TEXTS, LINKS, 400, seed=2):
        right += sum(a == b for a, b in zip(field.decode(webtext.page_blocks(page)), flags))
        total += len(flags)
    assert right >= 0.98 * total


def test_decoding_finds_the_best_of_all_sequences(field):
    for page, _ in webtext.labelled_pages(TEXTS, LINKS, 40, seed=3):
        blocks = webtext.page_blocks(page)[:8]
        odds = [sum(field.weights.get(f, 0) for f in b.features) for b in blocks]

        def score(states):
            return sum(o for o, s in zip(odds, states) if s) + sum(field.follow[a][b] for a, b in zip(states, states[1:]))

        best = max(score([k >> i & 1 for i in range(len(blocks))]) for k in range(1 << len(blocks)))
        assert score([int(k) for k in field.decode(blocks)]) >= best - 1e-9


def test_main_text_of_a_page(spark, field):
    page = """<title>T</title><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">Cookies?</div>
    <article><h1>Caf&eacute;  &amp; tea</h1><p>One<br>two <b>three</b>.<p>Four &lt;five&gt;<!-- <p>no</p> --><script>var a = "<p>";</script>
    <div class="ad">Buy.</div><p>Six.</p></article><section id="comments"><p>First!</p></section><form><label>Mail</label></form><footer>&copy; x</footer>"""
    rows = [(1, "u", page, "old"), (1, "u", page, "old"), (2, None, None, "old"), (3, "u", "", "old"), (None, "u", "<p", "old")]
    found = webtext.main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"), field).collect()
    assert Counter((r.page_id, r.text) for r in found if r.page_id) == Counter(
        {(1, "Café & tea\n\nOne two three.\n\nFour <five>\n\nSix."): 2, (2, ""): 1, (3, ""): 1})


def _hard_negatives(rows, per_anchor=5, low=80, high=100):
    valid = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in valid:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in valid if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:per_anchor]:
            fits = [s for s in scored if s[2] != label and -low * score <= -100 * s[0] <= -high * score][:per_anchor]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)], rng.randrange(3)) for i in range(400)]
    rows += [(i, rows[7][1], i % 3) for i in range(400, 460)]  # one vector many times
    rows += [(460, [0.0] * 12, 1), (470, [-x for x in rows[7][1]], 9), (480, rows[7][1], 9), (490, [], 1), (471, [0.5] * 7, 1)]
    rows += [(500, None, 1), (510, rows[3][1], None), (None, rows[3][1], 1), (520, [math.nan] * 12, 1), (530, [None, *rows[3][1][1:]], 1), (540, [math.inf] * 12, 1)]
    monkeypatch.setattr(negatives, "SHARD_ROWS", 100)
    monkeypatch.setattr(negatives, "CHUNK_ANCHORS", 20)
    schema = "vec_id bigint, embedding array<double>, label int"
    scored = negatives.scored_rows(spark.createDataFrame(rows + rows[:3], schema))
    from pyspark.sql import functions as F
    found = negatives.hard_negatives(scored, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _hard_negatives(rows)
    empty = negatives.scored_rows(spark.createDataFrame([], schema))
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    rng = random.Random(8)
    words = {"en": ("the", "water", "thing", "with", "other"), "de": ("über", "wasser", "nicht", "schön", "und")}
    texts = [(lang, " ".join(rng.choice(words[lang]) + rng.choice("aeiou") for _ in range(40))) for lang in words for _ in range(12)]
    names = ["_key", "_own", "_id", "_hash", "_lang", "_n", "score", "lang_pred", "others", "a.b"]
    rows = [(k, text, lang, *[f"{name}{k}" for name in names]) for k, (lang, text) in enumerate(texts)]
    rows.append((99, *rows[3][1:]))  # a copy
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    spark.createDataFrame([("q", rows[5][1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {"language": set(range(24)) | {99}, "near duplicates": set(range(24)), "benchmark": (set(range(24)) | {99}) - {5}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} == {r for r in rows if r[0] in kept[name]}, name
