"""Language of documents, word by word, with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parasol.llm import crf, grams
from parasol.llm.common import batches, documents, fresh, held_out

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights of trigrams, first and last letters and whole words for each label, and of steps between labels."""

    labels: list[str]
    tables: np.ndarray
    moves: np.ndarray


def _words(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Table rows (trigrams, first letters, last letters, word), word starts, word sizes, words per text."""
    split = [t.lower().split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    data = np.frombuffer("".join(f"{w} " for words in split for w in words).encode("utf-8", "replace"), np.uint8)
    stop = np.flatnonzero(data == 32)
    start = np.concatenate([[0], stop[:-1] + 1]).astype(np.int64) if len(stop) else stop
    rows = grams.trigrams(data)
    rows[stop] = 0
    first, last = grams.ends(data, start, stop)
    return [rows, first, last, grams.names(rows, start)], start, stop - start, counts


def _scores(model: LanguageModel, rows: list[np.ndarray], start: np.ndarray) -> np.ndarray:
    t = model.tables
    return grams.pooled(t[0], rows[0], start) + t[1][rows[1]] + t[2][rows[2]] + t[3][rows[3]]


def train(texts: list[str], langs: list[str], rounds: int = 4, pieces: int = 3, rate: float = 0.3,
          seed: int = 6) -> LanguageModel:
    """Fit the field on documents of one language each.

    Parts of up to ``pieces`` documents are put in a row, so that the field
    learns how seldom the language changes inside a text and what it looks
    like when it does. Steps follow the gradient, scaled by its history.
    """
    labels = sorted(set(langs))
    model = LanguageModel(labels, np.zeros((4, grams.TABLE, len(labels))), np.eye(len(labels)) * 2)
    gold_of = np.array([labels.index(x) for x in langs], np.int64)
    rng, seen, seen_moves = np.random.default_rng(seed), np.full(model.tables.shape, 1e-3), 1.0
    for _ in range(rounds if len(labels) else 0):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 120):
            batch = order[at:at + 120]
            rows, start, size, counts = _words([texts[i] for i in batch])
            gold = np.repeat(gold_of[batch], counts)
            lengths = np.add.reduceat(counts, np.arange(0, len(counts), pieces))
            found, used = crf.marginals(_scores(model, rows, start), lengths, model.moves)
            change = np.eye(len(labels))[gold] - found
            step = np.stack([grams.scattered(rows[0], np.repeat(change, size + 1, 0)),
                             *(grams.scattered(r, change) for r in rows[1:])])
            seen += step * step
            model.tables += rate * step / np.sqrt(seen)
            move = crf.moves_seen(gold, lengths, len(labels)) - used
            seen_moves = seen_moves + move * move
            model.moves += rate * move / np.sqrt(seen_moves)
    model.tables = model.tables.astype(np.float32)
    return model


def predict(model: LanguageModel, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, share of the text (by length of words) that it holds and certainty, for whole texts.

    Certainty is the mean probability of each word's own likeliest language,
    so it is high for clean text in several languages too.
    """
    parts = [_predicted(model, [t or "" for t in part]) for part in batches(texts)]
    langs, shares, certain = zip(*parts)
    return [x for part in langs for x in part], np.concatenate(shares), np.concatenate(certain)


def _predicted(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """:func:`predict` for texts that are held in memory together with the scores of all their words."""
    rows, start, size, counts = _words(texts)
    found, _ = crf.marginals(_scores(model, rows, start), counts, model.moves.astype(np.float32))
    of = np.repeat(np.arange(len(texts)), counts)
    held = np.stack([np.bincount(of, found[:, k] * size, len(texts)) for k in range(found.shape[1])], 1)
    total = np.maximum(held.sum(1), 1e-9)
    held, sure = held / total[:, None], np.bincount(of, found.max(1) * size, len(texts)) / total
    letters = [any(map(str.isalpha, t)) for t in texts]
    return ([model.labels[k] if ok else UNKNOWN for k, ok in zip(held.argmax(1), letters)],
            *(np.where(letters, np.clip(x, 0, 1), 0.0) for x in (held.max(1), sure)))


def fit(docs: DataFrame, per_label: int = 500, words: int = 150) -> LanguageModel:
    """Model from at most ``per_label`` documents of each ``lang``, ``words`` words in a row from each.

    Documents are chosen by a hash of their id; those that :func:`held_out`
    sets apart and those without ``lang`` are never used.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= per_label).select("doc_id", "lang").distinct())
    pieces = F.split(F.col("text"), r"\s+")
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size(pieces) - words)) + 1
    rows = (known.join(F.broadcast(chosen), ["doc_id", "lang"]).where("text is not null")
            .select("doc_id", "lang", F.array_join(F.slice(pieces, at.cast("int"), words), " ").alias("text"))
            .dropDuplicates(["doc_id", "lang"]).orderBy("doc_id", "lang").collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score",
                  sure: str | None = None) -> DataFrame:
    """``docs`` with the predicted language and its share of the text; with the certainty too if ``sure`` names it.

    ``und`` and 0 stand for a NULL text, one without a letter, and any text
    if the model knows no language. Only ``text`` is read.
    """
    @F.pandas_udf("lang string, share double, sure double")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not model.labels:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "share": 0.0, "sure": 0.0})
        langs, shares, certain = predict(model, texts) if len(texts) else ([], [], [])
        return pd.DataFrame({"lang": langs, "share": shares, "sure": certain})

    (found,) = fresh(docs, "found")
    out = docs.withColumn(found, of(F.col("text")))
    told = {lang: "lang", score: "share"} | ({sure: "sure"} if sure else {})
    return out.withColumns({name: F.col(f"{found}.{field}") for name, field in told.items()}).drop(found)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = documents(spark, root)
    out = with_language(docs.select("doc_id", "text"), fit(docs))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
