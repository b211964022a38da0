"""Repeated substrings by merging Burrows-Wheeler transforms.

A string of 100 bytes holds 85 runs of 16 bytes; the one with the smallest
hash is its anchor, wherever the string occurs. So equal strings meet under
equal anchors, and the suffixes to compare are those of the few bytes around
an anchor. Texts around anchors that occur once hold no repeat; equal
surroundings count once. What is left goes, anchor by anchor, into
Burrows-Wheeler transforms of two shards, which are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parasol.llm.common import documents
from parasol.session import saved

SIZE, GRAM = 100, 16
_SIDE = (SIZE - GRAM) // 2
_WORD = 50  # bytes that a round of the merge looks at; SIZE is _WORD times a power of two
_STEP = 1 << 20
_SHARD = 1 << 22  # bytes of surroundings merged at a time


def _anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position, first start and last start of each anchor and the strings it stands for."""
    raw, wide = np.frombuffer(data, np.uint8), SIZE - GRAM + 1
    found = []
    for a in range(0, len(raw) - SIZE + 1, _STEP):
        code = raw[a:a + _STEP + SIZE - 1].astype(np.uint64) + np.uint64(1)
        for k in (1, 2, 4, 8):  # hash of runs of 2, 4, 8 and 16 bytes
            code = code[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + (code[k:] ^ (code[k:] >> np.uint64(29)))
        code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        rank = (code >> np.uint64(32) << np.uint64(32)) | np.arange(len(code), dtype=np.uint64)
        n, k = len(code) - wide + 1, 1
        while 2 * k <= wide:  # least rank of 2, 4, ... runs, then of all that a string holds
            rank, k = np.minimum(rank[:-k], rank[k:]), 2 * k
        at = (np.minimum(rank[:n], rank[wide - k:wide - k + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        found.append((code[at[first]].view(np.int64), at[first] + a, first + a, np.append(first[1:], n) - 1 + a))
    if len(found) == 1:
        return found[0]
    code, at, first, last = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [()] * 4))
    new = np.append(True, at[1:] != at[:-1])[:len(at)]  # an anchor may go on in the next step
    return code[new], at[new], first[new], last[np.append(new[1:], True)[:len(at)]]


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the anchors alone."""
    for b in (b[i:i + 500] for b in batches for i in range(0, len(b), 500)):
        yield pd.DataFrame({"anchor": np.concatenate([_anchors(t.encode("utf-8", "replace"))[0] for t in b["text"]])})


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in (b[i:i + 500] for b in batches for i in range(0, len(b), 500)):
        around, found = [], []
        for text in b["text"]:
            data = text.encode("utf-8", "replace")
            found.append(_anchors(data))
            around += [xxh64_intdigest(data[lo:hi]) >> 1 for lo, hi in zip(found[-1][2].tolist(), (found[-1][3] + SIZE).tolist())]
        code, at, first, last = map(np.concatenate, zip(*found))
        of = np.repeat(np.arange(len(b)), [len(f[0]) for f in found])
        yield pd.DataFrame({"anchor": code, "around": np.array(around, np.int64), "doc_id": b["doc_id"].astype("Int64").array[of],
                            "twin": b["twin"].to_numpy()[of], "at": at, "back": at - first, "more": last - first})


def _words(text: np.ndarray) -> np.ndarray:
    """Hash of the ``_WORD`` symbols from each position on; the text is a circle."""
    code = np.resize(text, len(text) + _WORD - 1).astype(np.uint64) + np.uint64(1)
    for k in (1, 2, 4, 8, 16, _WORD - 32):  # windows of 2, 4, 8, 16, 32 and _WORD symbols
        code = code[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + (code[k:] ^ (code[k:] >> np.uint64(29)))
    return code


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _suffix_order(word: np.ndarray) -> np.ndarray:
    """Positions in the order of the ``SIZE`` symbols that follow, given the rank of each position's word."""
    k = _WORD
    while k < SIZE:
        key = word * (word.max() + 1) + np.roll(word, -k)
        word, k = _ranks(key) if 2 * k < SIZE else key, 2 * k
    return np.argsort(word)


def equal_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every position of the texts, each closed by one end mark: a number that equal strings of ``SIZE`` bytes share.

    The texts form two shards. Each shard's transform is built once; its
    symbols are words of ``_WORD`` bytes, so that a step back covers a word.
    The merge starts with one shard after the other and refines the
    interleave: a sort of the merged transform by word, then by interval,
    orders all suffixes by one word more. Where neighbours part in a round,
    their common prefix ends; after ``SIZE / _WORD`` rounds the intervals left
    are the repeated strings. Second result: where each text starts.
    """
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    whole = np.zeros(starts[-1], np.uint16)
    whole[np.delete(np.arange(starts[-1]), starts[1:] - 1)] = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1
    middle = starts[len(texts) // 2]
    words = np.split(_ranks(np.concatenate([_words(s) for s in (whole[:middle], whole[middle:]) if len(s)])), [middle])
    orders = [_suffix_order(w) if len(w) else np.zeros(0, np.int64) for w in words]
    before = [np.roll(w, _WORD)[o] for w, o in zip(words, orders)]  # the transforms
    source = np.repeat(np.array([0, 1], np.uint8), [len(w) for w in words])
    interval = np.zeros(len(source), np.int64)
    for _ in range(SIZE // _WORD):
        merged = np.empty(len(source), np.int64)
        merged[source == 0], merged[source == 1] = before
        merged = merged * (interval[-1] + 1) + interval
        order = np.argsort(merged)
        source, merged = source[order], merged[order]
        interval = np.concatenate([[0], np.cumsum(np.diff(merged) != 0)])
    number = np.empty(len(source), np.int64)
    number[orders[0]], number[middle + orders[1]] = interval[source == 0], interval[source == 1]
    return number, starts


def _earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """For each surroundings, the runs of starts whose strings an earlier surroundings of the same bucket has."""
    rows = rows.drop_duplicates(["anchor", "around", "bucket"])
    rows = rows[rows["bucket"].duplicated(keep=False)].sort_values(["none", "doc_id", "twin", "at"])
    if not len(rows):
        return pd.DataFrame({"anchor": [], "around": [], "first": [], "last": []}, dtype=np.int64)
    number, starts = equal_strings(rows["bytes"].tolist())
    counts = rows["more"].to_numpy() + 1
    ends = np.cumsum(counts)
    of = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(of)) - np.repeat(ends - counts, counts)
    bucket = pd.factorize(rows["bucket"])[0]
    again = pd.Series(bucket[of] * len(number) + number[starts[of] + offset]).duplicated().to_numpy()
    opens, closes = again.copy(), again.copy()
    opens[1:] &= ~again[:-1] | (offset[1:] == 0)
    closes[:-1] &= ~again[1:] | (offset[1:] == 0)
    row = of[opens]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[row], "around": rows["around"].to_numpy()[row],
                         "first": offset[opens], "last": offset[closes]})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole buckets of a sorted partition, about ``_SHARD`` bytes at a time."""
    held: list[pd.DataFrame] = []
    for b in (b for b in batches if len(b)):
        bucket = b["bucket"].to_numpy()
        tail = int((bucket == bucket[-1]).argmax())
        if sum(len(x) for x in held) * 2 * SIZE >= _SHARD and (tail or held[-1]["bucket"].iloc[-1] != bucket[0]):
            yield _earlier(pd.concat([*held, b[:tail]]))
            held = [b[tail:]]
        else:
            held.append(b)
    if held:
        yield _earlier(pd.concat(held))


def _removed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes and runs removed from each text, and the digest of the rest."""
    for b in rows:
        out = []
        for doc_id, text, spans in zip(b["doc_id"], b["text"], b["spans"]):
            data = text.encode("utf-8", "replace")
            gone, at, kept = [], 0, sha256()
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else [])):
                if gone and start <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], stop)
                else:
                    gone.append([start, stop])
            for start, stop in gone:
                kept.update(data[at:start])
                at = stop
            kept.update(data[at:])
            out.append((doc_id, len(data), sum(z - a for a, z in gone), gone, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"]).astype({"doc_id": "Int64"})


def repeated_substrings(docs: DataFrame) -> DataFrame:
    """What removing all later copies of strings of 100 bytes leaves of each document.

    A byte goes if a string of 100 bytes over it also starts earlier: in a
    document with a smaller doc_id (NULL last), or earlier in the same one.
    Rows: doc_id, n_bytes, n_removed, removed (byte spans, end exclusive) and
    kept_sha256. A NULL text is empty. Rows that repeat an id come in the
    order of their texts' hashes; equal rows count as one document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("twin"), text.alias("text"))
    schema = "anchor long, around long, doc_id long, twin long, at int, back int, more int"
    long = docs.where(F.octet_length("text") >= SIZE)
    often = saved(long.select("text").mapInPandas(_hashes, "anchor long").groupBy("anchor").count().where("count > 1").select(
        "anchor"), "anchors")
    hits = saved(long.mapInPandas(_placed, schema).join(often, "anchor"), "hits")
    place: Column = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "twin", "at")
    kinds = saved(hits.groupBy("anchor", "around").agg(F.min(F.struct(place.alias("p"), "back", "more")).alias("first")), "kinds")
    many = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    doubtful = kinds.join(many, "anchor").select("anchor", "around", "first.p.none", F.col("first.p.doc_id").alias("d"),
                                                 F.col("first.p.twin").alias("t"), "first.p.at", "first.back", "first.more")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("twin") == F.col("t"))
    cut = lambda at, n: F.substring("raw", at + 1, n)
    left, right = F.col("back") >= _SIDE, F.col("more") - F.col("back") + SIZE - GRAM >= _SIDE
    # A string has 42 bytes on one side of its anchor at least: surroundings that differ there on both sides never meet.
    sides = F.array(F.when(left, F.xxhash64("anchor", F.lit(0), cut(F.col("at") - _SIDE, F.lit(_SIDE)))),
                    F.when(right, F.xxhash64("anchor", F.lit(1), cut(F.col("at") + GRAM, F.lit(_SIDE)))))
    around = docs.join(doubtful, same).withColumn("raw", F.encode("text", "UTF-8")).select(
        "anchor", "around", "none", "doc_id", "twin", "at", "more", F.explode(F.array_compact(sides)).alias("bucket"),
        cut(F.col("at") - F.col("back"), F.col("more") + SIZE).alias("bytes"))
    again = around.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        _merged, "anchor long, around long, first int, last int")
    again = saved(again.groupBy("anchor", "around").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs")
    lo = F.col("at") - F.col("back")
    span = lambda a, z: F.struct(a.alias("start"), (z + SIZE).alias("stop"))
    known = kinds.join(again, ["anchor", "around"], "left").select("anchor", "around", F.col("first.p").alias("p"), "runs")
    spans = hits.join(known, ["anchor", "around"]).withColumn("spans", F.when(place != F.col("p"), F.array(
        span(lo, lo + F.col("more")))).otherwise(F.transform("runs", lambda r: span(lo + r["first"], lo + r["last"]))))
    spans = spans.where("spans is not null").groupBy("doc_id", "twin").agg(
        F.flatten(F.collect_set("spans")).alias("spans")).withColumnsRenamed({"doc_id": "d", "twin": "t"})
    return docs.join(spans, same, "left").select(
        "doc_id", "text", "spans").mapInPandas(
        _removed, "doc_id long, n_bytes long, n_removed long, removed array<array<int>>, kept_sha256 string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that strings of 100 bytes repeat from earlier ones."""
    return repeated_substrings(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256", "removed")
