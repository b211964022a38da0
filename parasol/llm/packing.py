"""Pack tokenized documents into sequences of one length: concatenate and cut."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parasol.llm.common import batches, documents
from parasol.session import saved

_CACHED_WORDS, _CACHED_CHARS = 500_000, 64
_ROWS, _CHARS, _BATCH = 1000, 1 << 20, 20_000  # documents, characters and different words handled at a time


class _Encoder:
    """Token ids of texts as little-endian bytes.

    For tokenizers that drop white space, so that words apart can be encoded
    apart. The words met first, which are mostly the frequent ones, stay
    known; a Python worker keeps them from task to task.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        here = {}
        for at in range(0, len(new), _BATCH):
            words = new[at:at + _BATCH]
            for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                here[word] = np.array(found.ids, self.dtype).tobytes()
        room = max(0, _CACHED_WORDS - len(self.known))
        kept = dict(islice((x for x in here.items() if len(x[0]) <= _CACHED_CHARS), room))
        self.known |= here
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in here.keys() - kept.keys():
            del self.known[word]
        return out


_encoder = lru_cache(maxsize=1)(_Encoder)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _tokenize(frames: Iterator[pd.DataFrame], path: str, end_id: int) -> Iterator[pd.DataFrame]:
    """Ids of each document, and how many ids of the same partition come before it."""
    encoder, before, part = _encoder(path), 0, TaskContext.get().partitionId()
    end = np.array([end_id], encoder.dtype).tobytes()
    for batch in frames:
        for at in range(0, len(batch), _ROWS):
            rows = batch[at:at + _ROWS]
            ids = [b + end for texts in batches(rows["text"], _CHARS) for b in encoder.encode(texts)]
            n = np.array([len(b) // len(end) for b in ids], np.int64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "doc_tokens": n, "part": part,
                                "before": before + np.cumsum(n) - n})
            before += int(n.sum())


def _cut(batches: Iterator[pd.DataFrame], length: int, dtype: str) -> Iterator[pd.DataFrame]:
    """Pieces of documents between the multiples of ``length`` in the whole row of ids."""
    for part in (batch[at:at + _ROWS] for batch in batches for at in range(0, len(batch), _ROWS)):
        rows = []
        for doc_id, data, at in zip(part["doc_id"], part["ids"], part["at"]):
            ids = np.frombuffer(data, dtype)
            edges = [0, *range(length - at % length, len(ids), length), len(ids)]
            rows += [(doc_id, a, b - a, ids[a:b].astype("<u4").tobytes(), len(ids), (at + a) // length, (at + a) % length)
                     for a, b in zip(edges, edges[1:])]
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        yield out.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids, full but for the last.

    Documents (doc_id, text) are tokenized once, each closed by ``end_id``,
    and written with running counts inside their partition. The partitions'
    totals then place every document in one long row of ids, which is cut at
    multiples of ``length``. Rows: doc_id, start, length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset. A NULL text is empty
    and gives its end id alone; repeated ids are packed row by row; an empty
    table gives no rows. ``tokenizer`` is the path of a tokenizer that drops
    white space, readable on every executor.
    """
    from tokenizers import Tokenizer

    dtype = id_type(Tokenizer.from_file(tokenizer).get_vocab_size())
    tokens = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda b: _tokenize(b, tokenizer, end_id),
        "doc_id long, ids binary, doc_tokens long, part int, before long"), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part")  # one row of 12 bytes for each task of the first pass
    return placed.select("doc_id", "ids", (F.col("base") + F.col("before")).alias("at")).mapInPandas(
        lambda b: _cut(b, length, dtype),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    return pack(documents(spark, root), default_tokenizer()).withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32")
