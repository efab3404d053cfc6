"""Column expressions shared by the operators."""

from cartograph.functions.numeric import parse_price, quotient_half_up, ratio_half_up, round_half_up, safe_ratio
from cartograph.functions.ranking import dedupe_top_k, rank_score, top_k
from cartograph.functions.sizes import SIZE_ORDER, size_rank
from cartograph.functions.text import compose_accents, fold_accents, is_blank, trim_ws, word_tokens

__all__ = [
    "SIZE_ORDER",
    "compose_accents",
    "dedupe_top_k",
    "fold_accents",
    "is_blank",
    "parse_price",
    "quotient_half_up",
    "rank_score",
    "ratio_half_up",
    "round_half_up",
    "safe_ratio",
    "size_rank",
    "top_k",
    "trim_ws",
    "word_tokens",
]
