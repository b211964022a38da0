"""Repeated passages by content-defined chunking with a gear rolling hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parasol.llm.common import documents
from parasol.session import saved

_GEAR = np.random.default_rng(256).integers(0, 1 << 32, 256, dtype=np.uint32)
_STEP = 1 << 21


def cuts(data: bytes, mean: int = 24, least: int = 8, most: int = 256) -> list[int]:
    """Ends of the chunks of ``data``.

    A chunk ends where the rolling hash of the last 32 bytes has its top bits
    zero, so text put in before a passage moves the cuts but for the first
    ones; chunks have ``least`` to ``most`` bytes, the last may be shorter.
    """
    raw, out, at = np.frombuffer(data, np.uint8), [], 0
    found = []
    for a in range(0, len(raw), _STEP):
        roll = _GEAR[raw[max(0, a - 31):a + _STEP]]
        for shift in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes, each byte shifted by its age
            roll = roll + np.concatenate([np.zeros(min(shift, len(roll)), np.uint32), roll[:-shift] << np.uint32(shift)])
        found.append(np.flatnonzero(roll < (1 << 32) // mean) + max(0, a - 31) + 1)
        found[-1] = found[-1][found[-1] > a]
    for end in [*(np.concatenate(found).tolist() if found else []), len(raw)]:
        while end - at > most:
            at += most
            out.append(at)
        if end - at >= least or end == len(raw) > at:
            out.append(end)
            at = end
    return out


def _chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    row = TaskContext.get().partitionId() << 33
    for b in (b[i:i + 500] for b in batches for i in range(0, len(b), 500)):
        out = []
        for doc_id, text in zip(b["doc_id"], b["text"]):
            data, at = (text or "").encode("utf-8", "replace"), 0
            for end in cuts(data):
                digest = xxh64_intdigest(data[at:end])
                out.append((digest - (1 << 64) if digest >> 63 else digest, doc_id, row, at, end, end == len(data)))
                at = end
            row += 1
        yield pd.DataFrame(out, columns=["digest", "doc_id", "row", "start", "stop", "last"]).astype({"doc_id": "Int64"})


def repeated_passages(docs: DataFrame, least: int = 80) -> DataFrame:
    """Spans of documents whose chunks all occurred before: ``least`` bytes or longer, or a whole document.

    Before means in a document with a smaller doc_id (NULL last), or earlier
    in the same one. Rows: doc_id, start, stop (UTF-8 bytes, end exclusive)
    and first_doc_id, the smallest document that one of the chunks comes from.
    Removing the spans leaves one copy of each passage. Documents without
    repeats give no row. A span inside a document is several chunks long, so
    that two chunks of one 64-bit digest by chance don't make one.
    """
    chunks = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _chunked, "digest long, doc_id long, row long, start int, stop int, last boolean"), "chunks")
    # Written tables on one side let Spark split the rows of a chunk that very many documents hold.
    often = saved(chunks.groupBy("digest").count().where("count > 1").select("digest"), "often")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "start")
    hits = saved(chunks.join(often, "digest"), "repeats")
    first = saved(hits.groupBy("digest").agg(F.min(place).alias("first")), "first")
    again = hits.join(first, "digest").where(place != F.col("first"))
    order = Window.partitionBy("row").orderBy("start")
    gap = (F.col("start") != F.lag("stop", 1, -1).over(order)).cast("int")
    runs = again.withColumn("gap", gap).withColumn("run", F.sum("gap").over(order))
    return runs.groupBy("row", "run").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("stop").alias("stop"),
        F.min("first.doc_id").alias("first_doc_id"), F.max("last").alias("last")).where(
        (F.col("stop") - F.col("start") >= least) | ((F.col("start") == 0) & F.col("last"))).drop("row", "run", "last")


def repeated_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that an earlier document, or an earlier part, already has."""
    return repeated_passages(documents(spark, root))
