"""Quality of documents, line by line, with a conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parasol.llm import crf, grams
from parasol.llm.common import batches, documents, held_out

# Bytes by kind: capitals, other letters, digits; the rest stand for themselves.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("a"):ord("z") + 1] = SHAPES[128:] = ord("a")
SHAPES[ord("0"):ord("9") + 1] = ord("0")
OWN, AS_PREVIOUS, AS_NEXT = range(3)


@dataclass
class QualityModel:
    """``tables``: what letters, their shapes, repeats and length say about a line, the next one and the one before."""

    tables: np.ndarray
    bias: float
    moves: np.ndarray


def _repeated(data: np.ndarray, rows: np.ndarray, line_start: np.ndarray) -> np.ndarray:
    """Bytes in each line that belong to a word equal to the word before it."""
    gap = (data == 32) | (data == 10)
    start = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    if not len(start):
        return np.zeros(len(line_start))
    stop = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    mixed = np.concatenate([[0], np.cumsum(np.where(gap, 0, rows * 0x9E3779B1 % 1000003))])
    inside = mixed[stop - 1] - mixed[np.minimum(start + 1, stop - 1)]  # trigrams that lie within the word
    size = stop - start
    code = inside * 1009 + size * 257 + data[start] + np.where(size > 1, data[stop - 1].astype(np.int64) * 31, 0)
    same = np.concatenate([[False], code[1:] == code[:-1]])
    line = np.searchsorted(line_start, start, "right") - 1
    return np.bincount(line, same * (size + 1), len(line_start))


def _lines(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Table rows (letters, shapes; share of repeats, length), line starts, line sizes, lines per text."""
    counts = np.array([t.count("\n") + 1 for t in texts], np.int64)
    data = np.frombuffer("".join(f"{t}\n" for t in texts).encode("utf-8", "replace"), np.uint8)
    stop = np.flatnonzero(data == 10)
    start = np.concatenate([[0], stop[:-1] + 1]).astype(np.int64)
    rows = [grams.trigrams(data), grams.trigrams(SHAPES[data])]
    size = stop - start
    repeats = _repeated(data, rows[0], start) / np.maximum(size + 1, 1)
    for r in rows:
        r[stop] = 0
    return [*rows, 1 + (repeats * 15).astype(np.int64), 20 + np.log2(size + 1).astype(np.int64)], start, size, counts


def _logits(model: QualityModel, rows: list[np.ndarray], start: np.ndarray, size: np.ndarray,
            counts: np.ndarray) -> np.ndarray:
    """Log odds of each line being good, from its own letters and those of its neighbours in the text."""
    letters, shapes, whole = model.tables
    said = (grams.pooled(letters, rows[0], start) + grams.pooled(shapes, rows[1], start)) / np.maximum(size, 1)[:, None]
    said += whole[rows[2]] + whole[rows[3]]
    first = np.zeros(len(start), bool)
    first[np.cumsum(counts) - counts] = True
    out = said[:, OWN] + model.bias
    out[1:] += np.where(first[1:], 0, said[:-1, AS_PREVIOUS])
    out[:-1] += np.where(first[1:], 0, said[1:, AS_NEXT])
    return out


def train(texts: list[str], good: list[int], rounds: int = 8, rate: float = 1.0, seed: int = 4) -> QualityModel:
    """Fit the field on documents whose lines all take the document's label; lines weigh by their length."""
    model = QualityModel(np.zeros((3, grams.TABLE, 3)), 0.0, np.eye(2))
    label, rng = np.array(good, np.int64), np.random.default_rng(seed)
    seen, seen_bias, seen_moves = np.full(model.tables.shape, 1e-4), 1.0, 1.0
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 100):
            batch = order[at:at + 100]
            rows, start, size, counts = _lines([texts[i] for i in batch])
            logit, gold = _logits(model, rows, start, size, counts), np.repeat(label[batch], counts)
            found, used = crf.marginals(np.stack([np.zeros_like(logit), logit], 1), counts, model.moves)
            weight = size / max(size.mean(), 1)
            change = (gold - found[:, 1]) * weight
            first = np.zeros(len(start), bool)
            first[np.cumsum(counts) - counts] = True
            of = np.zeros((len(start), 3))
            of[:, OWN] = change
            of[:-1, AS_PREVIOUS] = np.where(first[1:], 0, change[1:])
            of[1:, AS_NEXT] = np.where(first[1:], 0, change[:-1])
            each = np.repeat(of / np.maximum(size, 1)[:, None], size + 1, 0)
            step = np.stack([grams.scattered(rows[0], each), grams.scattered(rows[1], each),
                             grams.scattered(rows[2], of) + grams.scattered(rows[3], of)])
            seen += step * step
            model.tables += rate * step / np.sqrt(seen)
            seen_bias += change.sum() ** 2
            model.bias += rate * change.sum() / seen_bias ** 0.5
            move = (crf.moves_seen(gold, counts, 2) - used)
            seen_moves = seen_moves + move * move
            model.moves += 0.1 * move / np.sqrt(seen_moves)
    return model


def quality(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Share of each whole text, by length of lines, that is good; an empty text is one line without letters."""
    rows, start, size, counts = _lines([t or "" for t in texts])
    logit = _logits(model, rows, start, size, counts)
    found, _ = crf.marginals(np.stack([np.zeros_like(logit), logit], 1), counts, model.moves)
    of, weight = np.repeat(np.arange(len(texts)), counts), np.maximum(size, 1e-6)
    score = np.bincount(of, found[:, 1] * weight, len(texts)) / np.bincount(of, weight, len(texts))
    return np.clip(score, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 800, lines: int = 40, chars: int = 4000) -> QualityModel:
    """Model from at most ``per_label`` documents of each ``quality``, ``lines`` lines in a row from each.

    Lines are cut to ``chars`` characters. Documents are chosen by a hash of
    their id; those that :func:`held_out` sets apart are never used. Without
    labels every score is 0.5.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_label)
    chosen = chosen.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.min("quality").alias("other"))
    pieces = F.split(F.col("text"), "\n")
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size(pieces) - lines)) + 1
    part = F.transform(F.slice(pieces, at.cast("int"), lines), lambda x: F.substring(x, 1, chars))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen.where("quality = other")), "doc_id")
            .select("doc_id", "quality", F.array_join(part, "\n").alias("text"))
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return train([r.text for r in rows], [r.quality for r in rows])


def quality_scores(text: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([quality(model, part) for part in batches(texts)] or [np.zeros(0)]))

    return of(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, root)
    model = fit(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_scores(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
