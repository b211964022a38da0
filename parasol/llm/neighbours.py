"""Near duplicates among vectors, by comparing all vectors of a label in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.llm.multiindex import usable
from parasol.operators.components import connected_components
from parasol.session import saved

_TILE = 2048  # vectors that are compared with as many others at a time


def _merged(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of each row's group, after the groups of every u and v are joined."""
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        u, v = u[apart], v[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _linked(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the lots a and b of one label: their number for each vector, and a vector of its group.

    Single precision picks the rows and columns of a tile that may hold a
    link; double precision decides.
    """
    ids, copies, lot = (rows[c].to_numpy() for c in ("id", "copies", "lot"))
    unit = np.stack(rows["vec"].to_numpy())
    unit /= np.sqrt((unit * unit).sum(1))[:, None]
    rough, links, root = unit.astype(np.float32), np.zeros(len(ids), np.int64), np.arange(len(ids))
    one, two = (np.flatnonzero(lot == rows[c].iloc[0]) for c in ("a", "b"))
    same = rows["a"].iloc[0] == rows["b"].iloc[0]
    for i in range(0, len(one), _TILE):
        for j in range(i if same else 0, len(two), _TILE):
            p, q = one[i:i + _TILE], two[j:j + _TILE]
            maybe = rough[p] @ rough[q].T >= least - 1e-3
            p, q = p[maybe.any(1)], q[maybe.any(0)]
            close = (unit[p] @ unit[q].T >= least) & (p[:, None] != q)
            links[p] += close @ copies[q]
            if not same or i != j:
                links[q] += copies[p] @ close
            u, v = np.nonzero(close)
            root = _merged(root, p[u], q[v])
    return pd.DataFrame({"id": ids, "links": links, "other": ids[root]})[links > 0]


def near_duplicates(vectors: DataFrame, least: float = 0.93, most: int = 1 << 20) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of one label with a cosine of ``least`` or more.

    Equal vectors of a label are one item. The items of a label are dealt into
    lots of about ``most`` numbers, and every lot is compared with every other
    and itself, so no link is missed, however rare links are or however many a
    vector has. A pair of lots returns counts and groups, never single links:
    rows don't grow with the square of a group. Comparisons do grow with the
    square of a label.

    Rows: vec_id, n_links, component_id, kept. Vectors without label, that are
    NULL or zero or hold NULL or non-finite components link with nothing. Rows
    that repeat a vec_id count as vectors of their own.
    """
    good = usable(vectors.where("label is not null")).select("vec_id", F.col("label").cast("int").alias("label"), "vec")
    items = good.groupBy("label", "vec").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    items = saved(items.select(F.xxhash64("label", "vec").alias("id"), "*"), "items")
    lots = items.groupBy("label").agg(F.ceil(F.sum(F.size("vec")) / most).cast("int").alias("lots"))
    other = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    dealt = items.join(F.broadcast(lots), "label").withColumn("lot", F.pmod(F.xxhash64("id"), "lots").cast("int"))
    pairs = dealt.withColumn("other", other).select(
        "label", F.least("lot", "other").alias("a"), F.greatest("lot", "other").alias("b"), "lot", "id", "vec", "copies")
    found = saved(pairs.groupBy("label", "a", "b").applyInPandas(
        lambda rows: _linked(rows, least), "id long, links long, other long"), "links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    members = saved(items.select("id", "first").join(roots, F.col("id") == F.col("node")).select("id", "first", "root"),
                    "members")
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = members.join(lowest, "root").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id").select(
        "id", "component_id", "links")
    known = items.join(grouped, "id", "left").select(
        "label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("lowest"))
    ids = vectors.select(F.col("vec_id"), F.col("label").cast("int").alias("label"),
                         F.transform("embedding", lambda x: x.cast("double")).alias("vec"))
    out = ids.join(known, ["label", "vec"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("lowest", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all vectors: cosine of 0.93 or more within a label."""
    return near_duplicates(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
