"""From raw documents to packed training sequences, in five written stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.llm import language, mixing, packing, pii, simhash
from parasol.llm.common import documents, fresh
from parasol.session import hand_over_texts, saved

LEAST_SURE = 0.4  # mean probability of the likeliest language of each word


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length column brought up to date with changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words can't be told apart by language.

    Text in several languages stays. If no document says its language, there
    is nothing to tell by, and all documents with letters stay.
    """
    hand_over_texts(spark)
    model = language.fit(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, share, sure = fresh(docs, "lang_pred", "share", "sure")
    told = language.with_language(docs, model, lang, share, sure)
    return told.where((F.col(lang) != language.UNKNOWN) & (F.col(sure) >= LEAST_SURE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    hand_over_texts(spark)
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _measured(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring each source to its share of words, by leaving out, cutting or repeating documents."""
    return _measured(mixing.mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens, with their token ids."""
    hand_over_texts(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents below ``sf_dir``; each result is written before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
