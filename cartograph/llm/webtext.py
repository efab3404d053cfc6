"""Main text of web pages, by a conditional random field over the blocks of text between a page's block-level tags.

A block is described by the names of the elements around it (tags, classes, ids, roles) and by its text; the field also
weighs how kept and dropped blocks follow each other. It is trained on labelled pages that ``labelled_pages`` lays out:
texts of a bounded sample of the corpus, placed in menus, articles, comments and so on with the names that sites use.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table

SAMPLE_PAGES = 300  # about so many pages lend their texts to the training pages
SAMPLE_CHARS = 100_000  # longer pages lend none
TRAINING_PAGES = 800

# Elements inside a line of text, those whose content isn't text of the page, and those never closed.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
RAW = frozenset("script style title textarea iframe noscript template svg math object video audio canvas noframes".split())
VOID = frozenset("hr img input br meta link base area col embed source track wbr param".split())
# An element of these kinds ends when the next of its kind starts.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}

# Names of the elements around each part of a page; a name in brackets is a tag, others stand in classes and ids.
PARTS = {
    "article": "<article> <main> article content post entry story body text main maincontent prose blog single page",
    "menu": "<nav> <menu> nav navigation navbar menu breadcrumb breadcrumbs links toc pagination pager tabs",
    "header": "<header> header masthead topbar branding logo tagline banner",
    "footer": "<footer> footer copyright legal colophon bottom imprint",
    "sidebar": "<aside> sidebar aside widget rail related recommended trending popular secondary complementary",
    "notice": "<dialog> cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer warning message",
    "advert": "ad ads advert advertisement adslot sponsor sponsored promo promotion dfp outbrain taboola",
    "form": "<form> form newsletter subscribe signup login search contact poll survey",
    "comments": "comment comments commentlist reply replies responses disqus discussion respond reviews feedback",
    "share": "share sharing social follow tags meta author byline",
}
KEPT = "article"
UNNAMED = (KEPT, "menu", "footer")  # parts that also stand in elements without a name
LINE_TAGS = ("p",) * 9 + ("div", "li", "h2", "h3", "h4", "blockquote", "pre", "td", "dd", "section")
_WORDS = {w.strip("<>"): part for part, names in PARTS.items() for w in names.split()}
_TAGS = {w.strip("<>"): part for part, names in PARTS.items() for w in names.split() if w[0] == "<"}
_LONG_WORDS = sorted(w for w in _WORDS if len(w) > 4)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"""<(?:!--|[!?][^>]*+>|(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^"'<>]++)*+)>)""")


@dataclass
class Block:
    """Text between two block-level tags, with what describes it."""

    text: str
    features: frozenset[str]


@lru_cache(1 << 14)
def _names(tag: str, attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """What an element's tag, classes, ids and role say in the words of PARTS, and the parts that these belong to."""
    found, parts = {f"in {tag}"}, set()
    if tag in _TAGS:
        parts.add(f"nearest {_TAGS[tag]}")
    for match in _NAMED.finditer(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1 \2", match[1] or match[2] or match[3] or "")
        for word in re.split(r"[^a-z]+", value.lower()):
            known = [word] if word in _WORDS else [w for w in _LONG_WORDS if w in word]
            found.update(f"named {w}" for w in known)
            parts.update(f"nearest {_WORDS[w]}" for w in known)
    return frozenset(found), frozenset(parts)


def _text_features(text: str, linked: int, tag: str) -> set[str]:
    """What a block's own tag and text say."""
    words = text.count(" ") + 1
    found = {"any", f"tag {tag}", f"words {min(words.bit_length(), 7)}", f"linked {round(3 * linked / len(text))}"}
    if text[-1] in ".!?\"”»。":
        found.add("sentence")
    if "©" in text:
        found.add("copyright")
    return found


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order: references decoded, runs of white space made one space, empty ones left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    unclosed: set[str] = set()
    opened: Counter[str] = Counter()  # elements of each tag in the stack

    def close() -> None:
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, around, nearest = stack[-1]
            blocks.append(Block(text, around | nearest | _text_features(text, min(linked, len(text)), tag)))
        pieces.clear()
        linked, in_link = 0, False

    def read(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if in_link else 0

    while match := _TOKEN.search(page, at):
        read(page[at:match.start()])
        at = match.end()
        if match[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not match[1]
            continue
        if tag in RAW and not match[1]:
            end = None if tag in unclosed else re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(tag)
            continue
        close()
        if tag in VOID or tag in RAW:
            continue
        if match[1]:
            while opened[tag]:
                ended = stack.pop()[0]
                opened[ended] -= 1
                if ended == tag:
                    break
            continue
        if stack[-1][0] in SIBLINGS.get(tag, ()) or stack[-1][0] == "p":
            opened[stack.pop()[0]] -= 1
        opened[tag] += 1
        names, parts = _names(tag, match[3])
        stack.append((tag, stack[-1][1] | names, parts or stack[-1][2]))
    read(page[at:])
    close()
    return blocks


def labelled_pages(texts: list[str], links: list[str], n: int, seed: int = 0) -> Iterator[tuple[str, list[bool]]]:
    """``n`` pages with a flag for each of their blocks: whether it belongs to the article.

    ``texts`` fill articles as well as adverts, notices and comments, so that their names count more than their wording.
    """
    rng = random.Random(seed)

    def wrap(part: str, inner: str) -> str:
        if part in UNNAMED and rng.random() < 0.1:
            return f"<div>{inner}</div>"
        name = rng.choice(PARTS[part].split())
        if name.startswith("<"):
            return f"{name}{inner}</{name[1:]}"
        name = rng.choice((name, name, f"{name}-{rng.choice('abcxyz')}", f"site-{name}", f"{name} wide"))
        tag = rng.choice(("div", "div", "section", "ul" if "<li>" in inner else "div"))
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{name}">{inner}</{tag}>'

    def body(part: str) -> tuple[str, int]:
        if part in ("menu", "sidebar", "share") and rng.random() < 0.8:
            items = [html.escape(rng.choice(links)) for _ in range(rng.randrange(1, 9))]
            return "<ul>" + "".join(f'<li><a href="/x">{i}</a></li>' for i in items) + "</ul>", len(items)
        lines = [html.escape(rng.choice(texts)) for _ in range(rng.choice((1, 1, 1, 2, 4)))]
        if part == "footer":
            lines[0] = "&copy; " + lines[0]
        if part == "form":
            return "".join(f"<label>{line}</label><input><button>{html.escape(rng.choice(links))}</button>" for line in lines), 2 * len(lines)
        if len(lines) == 1 and rng.random() < 0.6:
            return lines[0], 1
        tag = rng.choice(LINE_TAGS)
        return "".join(f"<{tag}>{line}</{tag}>" for line in lines), len(lines)

    def other(parts: tuple[str, ...]) -> tuple[str, list[bool]]:
        part = rng.choice(parts)
        inner, blocks = body(part)
        return wrap(part, inner), [False] * blocks

    def article() -> tuple[str, list[bool]]:
        pieces, flags = [], []
        if rng.random() < 0.8:
            pieces.append(f"<h1>{html.escape(rng.choice(texts)[:60].strip() or 'x')}</h1>")
            flags.append(True)
        for _ in range(rng.choice((1, 3, 6, 12))):
            if rng.random() < 0.15:
                inner, more = other(("advert", "form", "share", "sidebar", "notice", "comments"))
                pieces.append(inner)
                flags += more
            tag = rng.choice(LINE_TAGS)
            line = f"<{tag}>{html.escape(rng.choice(texts))}</{tag}>"
            pieces.append(f"<section>{line}</section>" if rng.random() < 0.1 else line)
            flags.append(True)
        return wrap(KEPT, "".join(pieces)), flags

    for _ in range(n):
        before = [other(("menu", "header", "notice", "advert", "form")) for _ in range(rng.randrange(4))]
        after = [other(("footer", "sidebar", "comments", "advert", "share", "form", "notice", "menu")) for _ in range(rng.randrange(5))]
        parts = [*before, article(), *after]
        yield "<body>" + "".join(p for p, _ in parts) + "</body>", [f for _, flags in parts for f in flags]


@dataclass
class Field:
    """Log-odds of a block being kept by feature, and scores of following states (dropped 0, kept 1)."""

    weights: dict[str, float]
    follow: list[list[float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable sequence of kept and dropped blocks (Viterbi)."""
        (dd, dk), (kd, kk) = self.follow
        weight = self.weights.get
        drop = keep = 0.0
        came: list[tuple[bool, bool]] = []
        for k, block in enumerate(blocks):
            odds = sum(weight(f, 0.0) for f in block.features)
            if not k:
                drop, keep = 0.0, odds
                came.append((False, False))
                continue
            came.append((drop + dd < keep + kd, drop + dk < keep + kk))
            drop, keep = max(drop + dd, keep + kd), max(drop + dk, keep + kk) + odds
        kept = keep > drop
        out = []
        for from_keep in reversed(came):
            out.append(kept)
            kept = from_keep[kept]
        return out[::-1]


def fit_field(pages: list[tuple[list[Block], list[bool]]], steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Train on labelled pages by gradient ascent (Adam) on the likelihood of their label sequences."""
    names = sorted({f for blocks, _ in pages for b in blocks for f in b.features})
    index = {f: i for i, f in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    cells = [(p, t, index[f]) for p, (blocks, _) in enumerate(pages) for t, b in enumerate(blocks) for f in sorted(b.features)]
    page, place, feature = np.array(cells).T
    there = np.zeros((len(pages), longest), bool)
    truth = np.zeros((len(pages), longest), int)
    for p, (_, flags) in enumerate(pages):
        there[p, :len(flags)] = True
        truth[p, :len(flags)] = flags
    both = there[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        follow = theta[-4:].reshape(2, 2)
        odds = np.bincount(page * longest + place, theta[feature], there.size).reshape(there.shape)
        own = np.stack([np.zeros_like(odds), odds], 2)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, longest):
            onward = np.logaddexp.reduce(forward[:, t - 1, :, None] + follow, axis=1) + own[:, t]
            forward[:, t] = np.where(there[:, t, None], onward, forward[:, t - 1])
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(follow + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
        kept = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        pairs = np.exp(forward[:, :-1, :, None] + follow + (own + backward)[:, 1:, None, :] - total[:, None, None, None])
        gradient = np.bincount(feature, (truth - kept)[page, place], len(theta))
        gradient[-4:] = (seen - pairs[both].sum(0)).ravel()
        gradient = gradient / len(pages) - decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(dict(zip(names, theta[:-4].tolist())), theta[-4:].reshape(2, 2).tolist())


def fit_pages(pages: DataFrame, sample: int = SAMPLE_PAGES, training: int = TRAINING_PAGES) -> Field:
    """Train a field on pages laid out from the texts of about ``sample`` of ``pages``."""
    short = pages.where(F.length("html") <= SAMPLE_CHARS).select("html")
    share = max(short.count() // sample, 1)
    found = short.where(F.crc32(F.encode("html", "utf-8")) % share == 0).limit(2 * sample).toPandas()["html"]
    blocks = [b for page in sorted(found) for b in page_blocks(page)]
    links = [b.text for b in blocks if "linked 3" in b.features] or ["Home", "News", "About us"]
    texts = [b.text for b in blocks if "linked 3" not in b.features] or ["A short text.", "Another one, a little longer."]
    laid_out = [(page_blocks(page), flags) for page, flags in labelled_pages(texts, links, training)]
    return fit_field([(b, flags) for b, flags in laid_out if len(b) == len(flags)])


def main_text(pages: DataFrame, field: Field) -> DataFrame:
    """``pages`` with the ``text`` of their article: its blocks, joined by an empty line. Null and empty html have none."""
    shared = pages.sparkSession.sparkContext.broadcast(field)
    schema = pages.drop("text").withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch["html"].to_pylist():
                blocks = page_blocks(page or "")
                texts.append("\n\n".join(b.text for b, kept in zip(blocks, shared.value.decode(blocks)) if kept))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return pages.drop("text").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text(pages, fit_pages(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
