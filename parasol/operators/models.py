"""The weekly premium model: point-in-time training rows, boosted trees, evaluation and pricing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import dec
from parasol.operators.asof import asof_count, asof_join
from parasol.operators.pricing import FEATURES
from parasol.functions.joins import small

LABEL = "label"
ROWS_PER_SHARE, MOST_SHARES = 100_000, 8  # pricing walks the trees of every share, so there are few of them
BINS = 32  # candidate splits of a feature, and one


def premium_training_rows(charges: DataFrame, policies: DataFrame, riders: DataFrame, zones: DataFrame,
                          weather: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per paid charge of a known policy, with the features as they stood when it was charged.

    Rain comes from an as-of join of the charges with the zone readings, and
    past claims from an as-of count of the rider's claims; both are
    partitioned by (key, day), so neither a busy zone nor a busy rider lands in
    one task.
    """
    pol = policies.select(F.col("id").alias("policy_id"), F.col("zone_id").alias("p_zone"),
                          F.col("coverage_amount").alias("p_cover"))
    ch = charges.filter(F.col("payment_status") == "paid").select(
        F.col("id").alias("charge_id"), "policy_id", "user_id", "created_at", "final_premium"
    ).join(pol, "policy_id")
    z = small(zones.select(F.col("id").alias("p_zone"), "flood_risk_score", "zone_multiplier"))
    ch = ch.join(z, "p_zone")
    risk = riders.select(F.col("id").alias("user_id"), "risk_score")
    ch = ch.join(risk, "user_id", "left")
    ch = ch.withColumnRenamed("p_zone", "zone_id")
    with_rain = asof_join(ch, weather, "zone_id", "created_at", ["rainfall_mm", "rainfall_24h"], prefix="w_")
    counted = claims.filter(F.col("status").isNotNull() & (F.col("status") != "fraud_hold"))
    rows = asof_count(with_rain, counted, "user_id", "created_at", "created_at", "past_claims")
    return rows.select(
        "charge_id", "user_id",
        F.col("flood_risk_score").cast("double").alias("flood_risk_score"),
        F.col("zone_multiplier").cast("double").alias("zone_multiplier"),
        F.col("p_cover").cast("double").alias("coverage_amount"),
        F.coalesce(F.col("risk_score"), dec(rules.DEFAULT_RIDER_RISK, 4, 2)).cast("double").alias("rider_risk_score"),
        F.coalesce(F.col("w_rainfall_mm").cast("double"), F.lit(0.0)).alias("rainfall_mm"),
        F.coalesce(F.col("w_rainfall_24h").cast("double"), F.lit(0.0)).alias("rainfall_24h"),
        F.col("past_claims").cast("double").alias("past_claims"),
        F.col("final_premium").cast("double").alias(LABEL),
    )


def _edges(values: np.ndarray) -> np.ndarray:
    """Splits to try: between all values if they are few, at quantiles if not; infinity fills the rest."""
    seen = np.unique(values[np.isfinite(values)])
    if len(seen) > BINS:
        seen = np.unique(np.quantile(values[np.isfinite(values)], np.arange(1, BINS) / BINS, method="lower"))
    else:
        seen = (seen[:-1] + seen[1:]) / 2
    return np.concatenate([seen, np.full(BINS - len(seen), np.inf)])


def boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int, step: float = 0.05, depth: int = 4,
                  min_leaf: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, split values and leaf values of ``rounds`` trees, each fitted to what those before it leave of ``y``.

    Trees are complete: below a node that isn't worth a split all rows go left.
    """
    edges = np.stack([_edges(v) for v in x.T])
    bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)]).astype(np.uint8)
    row, start = np.arange(len(y)), y.mean()
    left_over = y - start
    for _ in range(rounds):
        node, features, splits = np.zeros(len(y), np.int64), [], []
        for wide in (1 << level for level in range(depth)):
            cells = [node * BINS + b for b in bins]
            n, total = (np.stack([np.bincount(c, w, wide * BINS) for c in cells]).reshape(-1, wide, BINS).cumsum(2)
                        for w in (None, left_over))
            rest, other = n[..., -1:] - n, total[..., -1:] - total
            gain = total ** 2 / np.maximum(n, 1) + other ** 2 / np.maximum(rest, 1) - total[..., -1:] ** 2 / np.maximum(n[..., -1:], 1)
            gain = np.where((n >= min_leaf) & (rest >= min_leaf), gain, 0).transpose(1, 0, 2).reshape(wide, -1)
            feature, at = np.divmod(gain.argmax(1), BINS)
            at[gain.max(1) <= 1e-9] = BINS - 1
            features.append(feature)
            splits.append(edges[feature, at])
            node = 2 * node + (bins[feature[node], row] > at[node])
        n = np.bincount(node, minlength=1 << depth)
        leaves = step * np.bincount(node, left_over, 1 << depth) / np.maximum(n, 1)
        left_over -= leaves[node]
        yield np.concatenate(features), np.concatenate(splits), leaves + start
        start = 0.0


class PremiumModel:
    """Boosted trees of every share of the training rows, for features scaled by ``mean`` and ``std``; shares count alike."""

    SCHEMA = "share int, number int, features array<bigint>, splits array<double>, leaves array<double>"

    def __init__(self, mean: list[float], std: list[float], trees: pd.DataFrame):
        self.mean, self.std, self.trees = list(mean), list(std), trees.sort_values(["share", "number"])

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the price in a column ``prediction``."""
        mean, std, shares = self.mean, self.std, self.trees["share"].nunique()
        features, splits, leaves = (np.stack(self.trees[c]) for c in ("features", "splits", "leaves"))

        @F.pandas_udf("double")
        def price(x: pd.DataFrame) -> pd.Series:
            values, row, out = _scaled(x, mean, std), np.arange(len(x)), np.zeros(len(x))
            for feature, split, leaf in zip(features, splits, leaves):
                node = np.zeros(len(x), np.int64)
                while len(node) and node[0] < len(split):
                    node = 2 * node + 1 + (values[row, feature[node]] > split[node])
                out += leaf[node - len(split)]
            return pd.Series(out / shares)

        return rows.withColumn("prediction", price(F.struct(*[F.col(c).cast("double").alias(c) for c in FEATURES])))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.mean, self.std)], "mean array<double>, std array<double>").write.parquet(f"{path}/scale")
        rows = [(int(s), int(n), *(np.asarray(v).tolist() for v in r)) for s, n, *r in self.trees.itertuples(index=False)]
        spark.createDataFrame(rows, self.SCHEMA).write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PremiumModel:
        return cls(*spark.read.parquet(f"{path}/scale").first(), spark.read.parquet(f"{path}/trees").toPandas())


def _scaled(x: pd.DataFrame, mean: list[float], std: list[float]) -> np.ndarray:
    """Standard scores; a missing value counts as the largest."""
    return np.nan_to_num((x[FEATURES].to_numpy(float) - mean) / std, nan=np.inf, posinf=np.inf)


def fit_premium_model(train: DataFrame, n: int, rounds: int = 200) -> PremiumModel:
    """Boosted trees on ``n`` rows, dealt at random into equal shares.

    Boosting on all rows at once takes several jobs for every round, and
    starting them takes longer than their work. So each share is boosted in
    one task, through all rounds, and the price is the mean over the shares.
    """
    scale = train.agg(*[f(c) for f in (F.avg, F.stddev) for c in FEATURES]).first()
    mean, std = [v or 0.0 for v in scale[:len(FEATURES)]], [v or 1.0 for v in scale[len(FEATURES):]]

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(_scaled(b, mean, std), b[LABEL].to_numpy(float)) for b in batches if len(b)]
        if parts:
            x, y = map(np.concatenate, zip(*parts))
            parts.clear()
            trees = pd.DataFrame(boosted_trees(x, y, rounds), columns=["features", "splits", "leaves"])
            trees.insert(0, "number", range(len(trees)))
            trees.insert(0, "share", TaskContext.get().partitionId())
            yield trees

    shares = min(n // ROWS_PER_SHARE + 1, MOST_SHARES)
    return PremiumModel(mean, std, train.select(*FEATURES, LABEL).repartition(shares).mapInPandas(grow, PremiumModel.SCHEMA).toPandas())


def evaluate_premium_model(model: PremiumModel, holdout: DataFrame) -> dict:
    """MAE and R^2 of the model on labelled rows."""
    pred = model.transform(holdout)
    ev = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction")
    return {"mae": ev.setMetricName("mae").evaluate(pred), "r2": ev.setMetricName("r2").evaluate(pred)}


def train_premium_model(rows: DataFrame, rounds: int = 200, seed: int = 42) -> tuple[PremiumModel, dict]:
    """80/20 split, fit on the 80 %, report MAE and R^2 on the 20 %."""
    data = rows.withColumn("past_claims", F.col("past_claims").cast("double")).cache()
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    n_train, n_test = train.count(), test.count()
    if not n_train:
        raise ValueError("There is no paid charge to learn premiums from")
    model = fit_premium_model(train.coalesce(n_train // ROWS_PER_SHARE + 1), n_train, rounds)
    report = {"rows": n_train + n_test, "train_rows": n_train, "test_rows": n_test,
              **(evaluate_premium_model(model, test) if n_test else {"mae": None, "r2": None})}
    data.unpersist()
    return model, report


def predict_premium(model: PremiumModel, inputs: DataFrame) -> DataFrame:
    """Model price per pricing-input row."""
    return model.transform(inputs).select("user_id", "prediction")
