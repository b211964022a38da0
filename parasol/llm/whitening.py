"""Whitening of vectors: uncorrelated components of equal spread, the widest first.

The covariance is summed up on the executors from exact integers. Its
eigenvectors are found in single precision, which is quick and rough, and
then corrected by matrix multiplications alone in extended precision
(Ogita and Aishima's iteration, which about doubles the right digits each
time). That correction divides by differences of eigenvalues, so the vectors
of a cluster of nearly equal ones are first turned by a small eigenvalue
problem of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.llm.common import fresh
from parasol.session import saved

STEPS_PER_UNIT = 256  # vectors are taken as whole numbers of these steps
COMPONENTS = 4
HALF = 1 << 31
HIGH = np.longdouble


def whole(vector: Column) -> Column:
    """Each entry in whole steps, rounded down; NULL for vectors that are NULL or hold NULL or non-finite entries."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)))


def _measured(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Vectors by falling eigenvalue, with the eigenvalues and what is amiss: off the diagonal, and in length and angle."""
    left, s = np.eye(len(a), dtype=HIGH) - x.T @ x, x.T @ (a @ x)
    values = np.diag(s) / (1 - np.diag(left))
    order = np.argsort(-values, kind="stable")
    pick = np.ix_(order, order)
    return x[:, order], values[order], ((s + s.T) / 2)[pick], ((left + left.T) / 2)[pick]


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric ``matrix`` from rough ``vectors``, in extended precision."""
    a, x = matrix.astype(HIGH), vectors.astype(HIGH)
    size = np.abs(a).sum(axis=1).max()
    least = 4 * size * np.finfo(HIGH).eps * len(a)
    for _ in range(rounds):
        x, values, s, left = _measured(a, x)
        error = np.abs(s - np.diag(np.diag(s))).sum(axis=1).max() + size * np.abs(left).sum(axis=1).max()
        # Within a cluster only the span is known yet. A small problem of its own gives the directions.
        starts = np.flatnonzero(np.concatenate([[True], values[:-1] - values[1:] > 2 * error]))
        for i, j in zip(starts, [*starts[1:], len(values)]):
            part = x[:, i:j]
            inner = part.T @ (a @ part) - values[i:j].mean() * (part.T @ part)
            if j - i > 1 and np.abs(inner).max() > least:
                x[:, i:j] = part @ np.linalg.eigh((inner / np.abs(inner).max()).astype(float))[1][:, ::-1].astype(HIGH)
        x, values, s, left = _measured(a, x)
        gap = values[None, :] - values[:, None]
        wanted = s + values[None, :] * left
        apart = np.abs(wanted) < 0.01 * np.abs(gap)  # equal eigenvalues leave the directions free: only make them upright
        x = x + x @ np.where(apart, wanted / np.where(apart, gap, 1), left / 2)
        if error <= least:
            break
    x, values, _, _ = _measured(a, x)
    return values, x


@dataclass
class Whitening:
    """What :func:`fit` has learned: vectors, their sums by dimension, and the widest components."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float | None = None

    def components(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of vectors in whole steps; NaN for a component without spread."""
        base = np.array([float(s // self.n) for s in self.sums])  # whole steps first, so that nothing is lost to rounding
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            out = (x.astype(float) - base - rest) @ self.directions / np.sqrt(self.values)
        return np.where(self.values > 0, out, np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the dimensions of (n x - sum)^2; None where a long can't hold it."""
        largest = np.abs(x.astype(float)).max(initial=0) * self.n + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest ** 2 * max(1, x.shape[1]) < 2 ** 62 else object
        d = x.astype(kind) * self.n - np.array(self.sums, dtype=kind)
        return [int(v) if v < 2 ** 63 else None for v in (d * d).sum(axis=1)]


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _rows_summed(parts: DataFrame) -> np.ndarray:
    """The matrix whose rows, as (row, values), are spread over ``parts`` in shares to be added up."""
    total = parts.groupBy("row").applyInPandas(
        lambda pdf: pd.DataFrame({"row": [pdf["row"].iloc[0]], "values": [np.stack(pdf["values"].to_numpy()).sum(axis=0)]}),
        "row int, values array<double>").toPandas().sort_values("row")
    return np.stack(total["values"].to_numpy())


def _products(vectors: DataFrame, centred, name: str) -> np.ndarray:
    """Sum over ``vectors`` of the outer product of ``centred`` with itself."""
    def shares(batches):
        total = 0
        for pdf in batches:
            if len(pdf):
                y = centred(_stack(pdf[name]))
                total = total + y.T @ y
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "values": list(total)})

    return _rows_summed(vectors.mapInPandas(shares, "row int, values array<double>"))


def fit(vectors: DataFrame, name: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components from the distinct vectors of column ``name`` (whole steps); None without any.

    The driver receives sums by dimension and one matrix of dimension by
    dimension, whatever the number of vectors.
    """
    once = saved(vectors.select(name).where(F.size(name) > 0).distinct(), "distinct_vectors")
    n = once.count()
    if not n:
        return None

    def halves(batches):  # sums of longs, in two halves that can't overflow
        total = 0
        for pdf in batches:
            if len(pdf):
                x = _stack(pdf[name])
                total = total + np.stack([(x // HALF).sum(axis=0), (x % HALF).sum(axis=0)])
        if np.ndim(total):
            yield pd.DataFrame({"row": range(total.shape[1]), "high": total[0], "low": total[1]})

    by_row = once.mapInPandas(halves, "row int, high long, low long").groupBy("row").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).orderBy("row").collect()
    sums = [int(r.high) * HALF + int(r.low) for r in by_row]
    near = np.array([float((2 * s + n) // (2 * n)) for s in sums])
    off = np.array([HIGH(s - int(m) * n) / n for s, m in zip(sums, near)])
    # Centred on whole numbers, products are exact; the rest of the mean is taken off afterwards.
    covariance = _products(once, lambda x: x.astype(float) - near, name).astype(HIGH) / n - np.outer(off, off)
    scale = np.abs(covariance).max() or HIGH(1)
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1][:, ::-1]
    values, directions = refine(covariance / scale, rough)
    values = np.where(values > len(values) * np.finfo(float).eps * values.max(initial=0), values * scale, 0)
    found = Whitening(n, sums, directions[:, :components].astype(float), values[:components].astype(float),
                      float(np.trace(covariance)))
    spread = found.values > 0
    if spread.any():
        white = _products(once, lambda x: found.components(x)[:, spread], name) / n
        found.identity_error = float(np.abs(white - np.eye(spread.sum())).max())
    return found


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vectors`` without ``column``, one row for each row and component.

    Added columns: component, n, deviation, whitened, explained, identity_error
    (with underscores before a name that the table has already). Rows whose
    vector is NULL or empty, or holds NULL or non-finite entries, are left out,
    and so are those whose length isn't the commonest one (of equally common
    ones, the longest). Repeated rows all get their components but count once
    in the fit. A component along which nothing varies has NULL in whitened.
    An empty table gives no rows.
    """
    x, = fresh(vectors, "x")
    names = fresh(vectors, "component", "n", "deviation", "whitened", "explained", "identity_error")
    types = ["int", "long", "long", "double", "double", "double"]
    rows = vectors.withColumn(x, whole(F.col(column))).where(F.size(x) > 0)
    length = rows.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size(x) == (length["size"] if length else 0))
    found = fit(rows, x, components)
    result, = fresh(rows, "result")
    fields = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    if found is None:
        return rows.drop(column, x).withColumns({n: F.lit(None).cast(t) for n, t in zip(names, types)}).limit(0)

    @F.pandas_udf(f"array<struct<{fields.replace('` ', '`:')}>>")
    def each(batch: pd.Series) -> pd.Series:
        steps = _stack(batch)
        white, deviation = found.components(steps), found.deviations(steps)
        return pd.Series([[{names[0]: k + 1, names[1]: found.n, names[2]: d, names[3]: None if np.isnan(v) else float(v),
                            names[4]: float(found.values[k] / found.trace) if found.trace else None, names[5]: found.identity_error}
                           for k, v in enumerate(w)] for w, d in zip(white, deviation)])

    keep = [F.col(f"`{c}`") for c in vectors.columns if c != column]
    return rows.select(*keep, F.explode(each(x)).alias(result)).select(*keep, f"{result}.*")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four widest whitened components of every row of ``embeddings``."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
