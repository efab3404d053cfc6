"""Raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the stages before it kept, and returns them with
the columns they came with; the last returns packed token sequences. ``run`` writes every stage's rows to the shared
folder named by ``spark.checkpoint.dir`` and gives them to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.decontaminate import benchmark_words
from cartograph.llm.language import UNKNOWN, fit_languages, predict_languages
from cartograph.llm.neardup import near_duplicates
from cartograph.llm.packing import pack
from cartograph.llm.privacy import redact
from cartograph.llm.tables import corpus_table, stored

STAGE_COLUMNS = ("doc_id", "text", "lang")
MIN_LANGUAGE_SCORE = 0.3  # below, a text is in no language known from the labels


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, lang and, as one column, all others, whose names then can't clash with those a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in STAGE_COLUMNS]
    return docs.select(*STAGE_COLUMNS, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` was given, in their order."""
    return docs.select(*[F.col(c) if c in STAGE_COLUMNS else F.col("others").getField(c).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages, and name it where it wasn't.

    Where no document has a label to learn from, all whose text has a letter stay, without a language.
    """
    texts = _apart(docs)
    network = fit_languages(texts)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(texts, network)
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _together(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and each document without any."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key"))
    own = _apart(docs).withColumn("_own", key)
    found = own.join(kept.distinct(), F.col("_own") == F.col("_key"), "left_semi").dropDuplicates(["_own"])
    return _together(found, docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = benchmark_words(docs.select("doc_id", "text"), corpus_table(spark, folder, "benchmark")).where("n_hit > 0")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return _together(_apart(docs).join(found, same, "left_anti"), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
