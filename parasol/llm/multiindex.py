"""Nearest neighbours by inner product with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parasol.session import saved

_BLOCK = 4096  # vectors, and queries, that one task scores at a time


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vec) of the vectors that are not NULL, not all zero and free of NULL and non-finite components."""
    vec = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vec.alias("vec"), *(c for c in ("label",) if c in vectors.columns)).where(
        finite & F.exists("vec", lambda x: x != 0))


def _centroids(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from seeded random points; a cell left empty keeps its place."""
    centres = points[np.random.default_rng(10).choice(len(points), k, replace=len(points) < k)]
    for _ in range(rounds):
        cell = _nearest(points, centres)
        n = np.bincount(cell, minlength=k)[:, None]
        sums = np.stack([np.bincount(cell, x, k) for x in points.T], 1)
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) / 2 - points @ centres.T).argmin(1)


def _visited(query: np.ndarray, halves: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, enough: float) -> np.ndarray:
    """For each first-half centroid, a bit set of the second halves met before ``enough`` vectors are gathered.

    Pairs of centroids come by falling sum of their products with the query:
    the heap holds, for each row reached, its best pair not met yet.
    """
    cut = halves[0].shape[1]
    one, two = halves[0] @ query[:cut], halves[1] @ query[cut:]
    first, second = np.argsort(-one), np.argsort(-two)
    bits, heap, held = [0] * len(one), [(-(one[first[0]] + two[second[0]]), 0, 0)], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        bits[first[i]] |= 1 << int(second[j])
        held += sizes[first[i], second[j]]
        if j + 1 < len(second):
            heapq.heappush(heap, (-(one[first[i]] + two[second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(one[first[i + 1]] + two[second[0]]), i + 1, 0))
    return np.array(bits, np.uint64).view(np.int64)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other vectors of one block for each query, among the cells the query visits."""
    out = []
    if len(queries) and len(rows):
        vectors, two = np.stack(rows["vec"].to_numpy()), rows["two"].to_numpy(np.uint64)
        for at in range(0, len(queries), 256):
            part = queries[at:at + 256]
            asked = np.stack(part["vec"].to_numpy())
            score = np.where(part["bits"].to_numpy(np.uint64)[:, None] >> two & np.uint64(1), asked @ vectors.T, -np.inf)
            # One more than asked for: the query itself may be among them; ties at the edge all stay.
            edge = np.partition(score, max(0, len(rows) - k - 1), axis=1)[:, max(0, len(rows) - k - 1)]
            q, v = np.nonzero((score >= edge[:, None] - 1e-9) & (score > -np.inf))
            exact = (asked[q] * vectors[v]).sum(1)
            ids = rows["ids"].to_numpy()[v]
            out.append(pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy()[q], [len(i) for i in ids]),
                                     "vec_id": np.concatenate(ids) if len(ids) else [],
                                     "score": np.repeat(exact, [len(i) for i in ids])}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, cells: int = 64, share: float = 0.6,
            sample: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries`` (vec_id, vec).

    Both halves of a vector are quantised apart, by ``cells`` (64 at most)
    centroids each, fitted on at most ``sample`` vectors; every vector is
    indexed. A query walks through pairs of centroids by their summed product
    until it has met ``share`` of all vectors, and more than ``k`` of them, as
    it may be one itself, and ranks those exactly. A smaller share is faster
    and finds less; vectors without clusters need a large one. Equal vectors
    are one entry with the ``k + 1`` smallest ids, as no answer can hold more.
    Rows: query_id, rank, vec_id, score; ties go to the smaller vec_id.
    """
    same = Window.partitionBy("vec").orderBy("vec_id")
    entries = (vectors.select("vec_id", "vec").withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
               .groupBy("vec").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    entries = saved(entries, "entries")
    seen = entries.orderBy(F.xxhash64("vec")).limit(sample).select("vec").toPandas()["vec"]
    if not len(seen):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.stack(seen.to_numpy())
    cut = points.shape[1] // 2
    halves = (_centroids(points[:, :cut], cells), _centroids(points[:, cut:], cells))

    def quantised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["vec"].to_numpy())
                yield b.assign(one=_nearest(x[:, :cut], halves[0]), two=_nearest(x[:, cut:], halves[1]))

    index = saved(entries.mapInPandas(quantised, "vec array<double>, ids array<long>, one int, two int"), "index")
    sizes = np.zeros((cells, cells), np.int64)
    for r in index.groupBy("one", "two").count().collect():  # cells^2 rows at most
        sizes[r.one, r.two] = r["count"]
    lots = np.maximum(1, -(-sizes.sum(1) // _BLOCK)).tolist()
    asking = max(1, -(-queries.count() // _BLOCK))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (b[i:i + 64] for b in batches for i in range(0, len(b), 64)):
            bits = [_visited(v, halves, sizes, max(share * sizes.sum(), k + 1)) for v in b["vec"]]
            yield pd.DataFrame([(q, v, one, lot, int(x)) for q, v, row in zip(b["vec_id"], b["vec"], bits)
                                for one, x in enumerate(row) if x for lot in range(lots[one])],
                               columns=["vec_id", "vec", "one", "lot", "bits"])

    lot_of = F.pmod(F.xxhash64("vec"), F.element_at(F.array(*map(F.lit, lots)), F.col("one") + 1)).cast("int")
    routes = queries.select("vec_id", "vec").mapInPandas(
        routed, "vec_id long, vec array<double>, one int, lot int, bits long").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(asking)).cast("int"))
    blocks = index.withColumns({"lot": lot_of, "part": F.explode(F.sequence(F.lit(0), F.lit(asking - 1)))})
    keys = ["one", "lot", "part"]
    found = routes.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(
        lambda q, v: _best(q, v, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = usable(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
