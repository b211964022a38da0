"""Near duplicates by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parasol.llm.common import documents, fresh
from parasol.operators.components import connected_components
from parasol.session import saved

_BLOCK = 1 << 20  # shingles counted at a time


def fingerprint(text: str | None, words: int = 4) -> int:
    """Signed 64-bit SimHash of all runs of ``words`` words, repeats included.

    A-Z count as a-z; words lie between ASCII white space. Fewer words make
    one shingle of them all; no word (or NULL) gives 0. A bit is set if over
    half of the shingles' XXH64 hashes have it.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    whole = b" ".join(found)
    length = np.fromiter(map(len, found), np.int64, len(found))
    end = np.cumsum(length + 1) - 1
    n = max(1, len(found) - words + 1)
    first, last = (end - length)[:n], end[-n:]
    digest, ones = partial(xxh64_intdigest, seed=42), np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(first[at:at + _BLOCK].tolist(), last[at:at + _BLOCK].tolist())
        hashes = np.array([digest(whole[a:b]) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _masks(max_bits: int, spare: int) -> list[int]:
    """Masks of ``spare`` of ``max_bits + spare`` equal blocks: close pairs agree under one at least."""
    edges = np.linspace(0, 64, max_bits + spare + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, spare)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links within one bucket that connect whatever its close pairs connect.

    Each value met looks only at those not met yet, so a tight group costs
    one look per member and gives one link per member.
    """
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                yield from ((at, other) for other in rest[near])
                queue.extend(rest[near])
                rest = rest[~near]


def _bucket_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links inside each bucket of ``rows``, which holds whole buckets one after the other."""
    mask, block = rows["mask"].to_numpy(), rows["block"].to_numpy()
    value = rows["value"].to_numpy(np.uint64)  # bits of negative numbers are counted on their absolute value
    cut = np.flatnonzero((mask[1:] != mask[:-1]) | (block[1:] != block[:-1])) + 1
    start = np.concatenate([[0], cut]).astype(int)
    size = np.diff(np.concatenate([start, [len(rows)]]))
    two = start[size == 2]
    two = two[np.bitwise_count(value[two] ^ value[two + 1]) <= max_bits]
    more = [p for s, n in zip(start[size > 2], size[size > 2]) for p in _spanning(value[s:s + n], max_bits)]
    links = np.concatenate([np.stack([value[two], value[two + 1]], 1), np.array(more, np.uint64).reshape(-1, 2)])
    return pd.DataFrame(links.view(np.int64), columns=["a", "b"])


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by bucket; the last bucket of a batch may go on in the next."""
    open_rows: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch[["mask", "block"]].to_numpy()
        tail = int((key == key[-1]).all(1).argmax())
        if tail == 0 and open_rows and (open_rows[0][["mask", "block"]].iloc[0].to_numpy() == key[0]).all():
            open_rows.append(batch)
            continue
        closed = pd.concat([*open_rows, batch[:tail]])
        open_rows = [batch[tail:]]
        if len(closed):
            yield _bucket_links(closed, max_bits)
    if open_rows:
        yield _bucket_links(pd.concat(open_rows), max_bits)


def close_links(values: DataFrame, max_bits: int = 4, spare_blocks: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``values`` has distinct fingerprints in its column ``value``. They are cut
    into ``max_bits + spare_blocks`` blocks; a close pair agrees on
    ``spare_blocks`` of them, so it meets in a bucket of some choice of
    blocks, where its distance is verified. More spare blocks make more,
    smaller buckets.
    """
    blocks = F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in _masks(max_bits, spare_blocks)])
    keyed = values.select(F.posexplode(blocks).alias("mask", "block"), "value")
    near = keyed.repartition("mask", "block").sortWithinPartitions("mask", "block")
    return near.mapInPandas(lambda b: _links(b, max_bits), "a long, b long")


def simhash_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(value, group) for every distinct fingerprint of ``prints``: groups are chains of close fingerprints."""
    values = prints.select("value").distinct()
    roots = connected_components(close_links(values, max_bits))
    return values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", F.coalesce("root", "value").alias("group"))


def simhash_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id among the documents reachable over
    fingerprints at most ``max_bits`` apart. Repeated ids stay repeated rows;
    NULL ids get a row but never name a component unless alone; empty and
    NULL texts share fingerprint 0; other columns are ignored.
    """
    prints = saved(docs.select("doc_id", fingerprints(F.col("text"), words).alias("value")), "prints")
    first = prints.groupBy("value").agg(F.min("doc_id").alias("first"))
    groups = saved(first.join(simhash_groups(prints, max_bits), "value"), "groups")
    lowest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(lowest, "group").select("value", "component_id"), "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of rows that repeat an id one stays, too. Columns are returned as they came.
    """
    value, row, group = fresh(docs, "value", "row", "group")
    tagged = saved(docs.withColumns({value: fingerprints(F.col("text"), words), row: F.monotonically_increasing_id()}),
                   "prints")
    small = tagged.select(F.col(value).alias("value"), F.col("doc_id"), F.col(row).alias("row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = small.groupBy("value").agg(F.min(order).alias("first"))
    kept = (first.join(simhash_groups(small, max_bits), "value")
            .groupBy("group").agg(F.min("first")["row"].alias(row)).select(row))
    return tagged.join(kept, row, "left_semi").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents: 4-word shingles, at most 4 differing bits."""
    return simhash_duplicates(documents(spark, root))
