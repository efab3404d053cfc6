"""Which web addresses to accept: host and path rules, and a character model for addresses that no rule covers.

The rules label a part of the addresses. From these, one Markov model of characters is estimated for accepted
addresses and one for rejected ones. Contexts have up to five characters and fall back to shorter ones as far as they
are rare. An address is judged by the mean difference of the log-likelihoods of its characters; the threshold lies
between labelled addresses that the models haven't seen. Everything is DataFrame operations, and the model has a row
for every six characters that follow each other in an address, so it grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.tables import corpus_table, stored

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CONTEXT = 5  # characters
START = "\x02"  # fills the context of an address's first characters
SMOOTHING = 4.0  # characters that the shorter context counts for
HELD_OUT = 4  # one labelled address in so many sets the threshold and not the model
FREQUENT_SHARE = 100_000  # a gram is frequent if it makes up one of so many grams or more; there can't be more than that


@dataclass(frozen=True)
class Rule:
    """A verdict for addresses on ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """verdict and name of the longest rule that covers the address, or null."""
    out = F.lit(None).cast("struct<verdict: string, name: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        covers = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(covers, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("name"))).otherwise(out)
    return out


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of each address, with the ``CONTEXT`` before it, by one scan of the address."""
    text = F.concat(F.lit(START * CONTEXT), F.translate("url", _UPPER, _LOWER))
    gram = F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))." % (CONTEXT + 1)), 1)
    return urls.where(F.length("url") > 0).select("*", F.explode(gram).alias("gram"))


def character_model(urls: DataFrame) -> DataFrame:
    """gram, seen (how often it stands in ``urls``) and ratio: how much likelier its last character is if accepted.

    ``urls`` has url and n (how often it stands), and verdict, null where the models are not to learn from it; ratio is
    a difference of natural logarithms. A gram's model is that of the gram without its first character, moved towards
    the gram's own counts. So every join is on grams, with no more rows for one than there are different characters.
    """
    n = F.col("n").cast("double")
    sums = [F.sum(F.when(F.col("verdict") == v, n).otherwise(0)).alias(v) for v in (ALLOW, BLOCK)]
    counts = stored(_grams(urls).groupBy("gram").agg(F.count(F.lit(1)).alias("seen"), *sums), "url-characters")

    model = None
    for size in range(1, CONTEXT + 2):
        gram = F.substring("gram", CONTEXT + 2 - size, size)
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("seen").alias("seen"), *(F.sum(v).alias(v) for v in (ALLOW, BLOCK)))
        context = F.substring("gram", 1, size - 1)
        totals = level.groupBy(context.alias("context")).agg(*(F.sum(v).alias(f"{v}_all") for v in (ALLOW, BLOCK)),
                                                             F.count(F.lit(1)).alias("kinds"))
        level = level.withColumn("context", context).join(totals, "context")
        if model is None:
            shorter = {v: 1 / F.col("kinds") for v in (ALLOW, BLOCK)}
        else:
            level = level.withColumn("end", F.substring("gram", 2, size - 1)).join(model, "end")
            shorter = {v: F.col(f"{v}_share") for v in (ALLOW, BLOCK)}
        shares = [((F.col(v) + SMOOTHING * shorter[v]) / (F.col(f"{v}_all") + SMOOTHING)).alias(f"{v}_share") for v in (ALLOW, BLOCK)]
        if size > CONTEXT:
            return stored(level.select("gram", "seen", *shares).select(
                "gram", "seen", (F.log(f"{ALLOW}_share") - F.log(f"{BLOCK}_share")).alias("ratio")), "url-model")
        model = level.select(F.col("gram").alias("end"), *shares)


def url_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """id and score, the mean ratio of its characters by ``model``, of every address in ``urls`` (id, url).

    Grams such as those of ``https://`` stand in every address. The frequent ones, at most ``FREQUENT_SHARE``, are
    broadcast; a gram that is left stands in too small a share of the rows to make a hot key.
    """
    total = model.agg(F.sum("seen")).first()[0] or 0
    frequent = F.col("seen") * FREQUENT_SHARE >= total
    grams = _grams(urls).select("id", "gram").join(F.broadcast(model.where(frequent).select("gram", "ratio")), "gram", "left")
    rare = grams.where("ratio is null").drop("ratio").join(model.where(~frequent).select("gram", "ratio"), "gram")
    return grams.where("ratio is not null").unionByName(rare).groupBy("id").agg(F.avg("ratio").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score to every row of ``pages``; such columns are replaced.

    rule names the longest rule that covers the address and decides; score, the mean log-likelihood ratio of its
    characters, decides where there is none. Null and empty addresses have no score and are allowed, as are all that
    no rule covers if the rules don't label both accepted and rejected addresses. The threshold is half-way between the
    mean scores of accepted and rejected addresses that the model didn't learn from (of all, if it learnt from all).
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col("url"))
    urls = pages.where(F.length("url") > 0).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    urls = stored(urls.withColumns({"id": F.monotonically_increasing_id(), "verdict": matching_rule(host, path, rules).verdict}), "urls")
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    model = character_model(urls.withColumn("verdict", F.when(~held_out, F.col("verdict"))))
    scored = stored(urls.join(url_scores(urls, model), "id").select("url", "verdict", held_out.alias("held_out"), "score"), "url-scores")

    means = {r["verdict"]: r["mean"] for r in scored.where("verdict is not null").groupBy("verdict").agg(
        F.coalesce(F.avg(F.when(F.col("held_out"), F.col("score"))), F.avg("score")).alias("mean")).collect()}
    threshold = sum(means.values()) / 2 if len(means) == 2 else None
    unknown = F.when(F.col("score") < F.lit(threshold).cast("double"), BLOCK).otherwise(ALLOW)

    rule = matching_rule(host, path, rules)
    key = max(pages.columns, key=len) + "_"  # a name that no column has
    return pages.join(scored.select(F.col("url").alias(key), "score"), F.col("url") == F.col(key), "left").select(
        *pages.columns, host.alias("host"), path.alias("path"), rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], unknown).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page, and the rule behind it."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
