"""Text helpers: white-space trimming, blank tests and accent folding into word tokens."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space as a storefront trims it: ASCII space and controls plus the Unicode space separators.
WS_CLASS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | col.rlike(rf"^{WS_CLASS}*$")


def _fold_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letter their compatibility decomposition starts with.

    Built by rule from the Unicode database: every letter in Latin-1 Supplement, Latin Extended-A/B and
    Latin Extended Additional (which holds the Vietnamese letters) whose NFKD form, without combining
    marks, is one different character. Letters with no decomposition, such as đ, are left alone.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in ranges:
        for code in range(lo, hi + 1):
            ch = chr(code)
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def fold_accents(col: Column) -> Column:
    """Lowercase, map precomposed accented letters to their base letter and drop combining marks.

    Composed ("Tã") and decomposed ("Ta" + combining tilde) spellings fold to the same text.
    """
    lowered = F.lower(col)
    return F.regexp_replace(F.translate(lowered, FOLD_FROM, FOLD_TO), r"\p{M}+", "")


def word_tokens(col: Column) -> Column:
    """Maximal runs of letters and digits of the folded text, as an array of strings."""
    return F.regexp_extract_all(fold_accents(col), F.lit(r"([\p{L}\p{N}]+)"), 1)


@F.pandas_udf(StringType())
def compose_accents(texts: pd.Series) -> pd.Series:
    """Text in Unicode's composed form, which Spark has no function for; apply it to distinct values."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")
