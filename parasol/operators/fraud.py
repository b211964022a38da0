"""Fraud scoring: history rules, model features, decisions and the isolation forest.

History means the same rider's claims that come before a claim in
``(created_at, id)`` order, of any status. All look-backs run through
:func:`parasol.operators.lookback.lookback`, partitioned by rider and time
bucket, so a very active rider does not end up in a single task.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parasol.functions import rules
from parasol.functions.expressions import DAY_US, micros
from parasol.operators.claims import fraud_action, rule_flag_types, rule_scores
from parasol.operators.lookback import Spec, lookback

MODEL_FEATURES = ["claim_amount", "rainfall_mm", "claims_last_30d", "avg_claim_amount", "days_since_policy_start",
                  "trigger_type_encoded"]


def claim_rule_scores(claims: DataFrame, riders: DataFrame) -> DataFrame:
    rows = claims.select(F.col("id"), "user_id", "zone_id", "trigger_type", "created_at")
    out = rule_scores(rows, riders, tie="id")
    return out.select(F.col("id").alias("claim_id"), "duplicate_score", "velocity_score", "zone_mismatch_score",
                      "rule_score")


def claim_fraud_decisions(scores: DataFrame) -> DataFrame:
    score = F.least(F.lit(10), F.col("rule_score")).cast("decimal(4,2)")
    flags = rule_flag_types(F.col("duplicate_score"), F.col("velocity_score"), F.col("zone_mismatch_score"))
    return scores.select(
        "claim_id", score.alias("fraud_score"), flags.alias("flag_types"),
        F.coalesce(F.try_element_at(flags, F.lit(1)), F.lit("clean")).alias("check_type"),
        fraud_action(score).alias("action"), F.lit(False).alias("ml_powered"),
    )


def claim_fraud_features(claims: DataFrame, policies: DataFrame, weather: DataFrame, tie: str = "id",
                         target: str | None = None) -> DataFrame:
    """Six model features and the rule flags of every (target) claim from its 30-day history.

    ``tie`` orders a rider's claims at the same instant; ``target`` marks the
    rows to score when history-only rows are mixed in (a sweep's new claims
    against the stored ledger).
    """
    pol = policies.select(F.col("id").alias("policy_id"), micros(F.to_timestamp("start_date")).alias("_start_us"),
                          F.lit(True).alias("_in"))
    rain = weather.select(F.col("id").alias("weather_data_id"), F.col("rainfall_mm").alias("_rain"))
    keep = ["id", "user_id", "policy_id", "trigger_type", "claim_amount", "created_at", "weather_data_id"]
    keep += [c for c in (tie, target) if c and c not in keep]
    known = (
        claims.select(*keep)
        .join(pol, "policy_id", "left")
        .withColumn("_in", F.coalesce("_in", F.lit(False)))
    )
    specs = [
        Spec("_n30", rules.HISTORY_DAYS * DAY_US, when="_in"),
        Spec("_s30", rules.HISTORY_DAYS * DAY_US, kind="sum", value="claim_amount", when="_in"),
        Spec("_m30", rules.HISTORY_DAYS * DAY_US, kind="min", value="_start_us", when="_in"),
    ]
    hist = lookback(known, "user_id", "created_at", tie, specs, target=target)
    hist = hist.join(rain, "weather_data_id", "left")
    n = F.col("_n30")
    avg = F.when(n > 0, F.col("_s30").cast("double") / n).otherwise(F.lit(0.0))
    days = F.when(
        F.col("_m30").isNotNull(),
        F.when(micros(F.col("created_at")) >= F.col("_m30"), F.floor((micros(F.col("created_at")) - F.col("_m30")) / DAY_US))
        .otherwise(-F.floor((F.col("_m30") - micros(F.col("created_at"))) / DAY_US)),
    ).otherwise(F.lit(0)).cast("double")
    code = F.when(F.col("trigger_type") == "combined", 2).when(F.col("trigger_type") == "rainfall", 1).otherwise(0)
    feat = hist.select(
        F.col("id").alias("claim_id"), F.col("claim_amount").cast("double").alias("claim_amount"),
        F.coalesce(F.col("_rain").cast("double"), F.lit(0.0)).alias("rainfall_mm"),
        n.cast("int").alias("claims_last_30d"), avg.alias("avg_claim_amount"),
        days.alias("days_since_policy_start"), code.cast("int").alias("trigger_type_encoded"),
    )
    return with_feature_flags(feat)


def with_feature_flags(feat: DataFrame) -> DataFrame:
    flags = F.array_compact(F.array(
        F.when(F.col("claims_last_30d") >= 4, F.lit("HIGH_CLAIM_VELOCITY")),
        F.when(F.col("days_since_policy_start") < 3, F.lit("NEW_POLICY_CLAIM")),
        F.when((F.col("rainfall_mm") < 40) & (F.col("trigger_type_encoded") == 1), F.lit("LOW_RAINFALL_RAINFALL_CLAIM")),
        F.when(F.col("claim_amount") > 2 * F.col("avg_claim_amount"), F.lit("CLAIM_AMOUNT_SPIKE")),
    ))
    return feat.withColumn("flags", flags).withColumn("uplift", F.least(F.size("flags"), F.lit(2)).cast("int"))


# ---------------------------------------------------------------- isolation forest


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size) of one isolation tree, depth-first."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < thr]
        right = idx[sub[:, f] >= thr]
        nodes[me][1], nodes[me][2] = f, thr
        nodes[me][3] = build(left, depth + 1)
        nodes[me][4] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _scale(pdf: pd.DataFrame, mean: list[float], std: list[float]) -> np.ndarray:
    x = pdf[MODEL_FEATURES].to_numpy(dtype=float)
    return (x - np.asarray(mean)) / np.asarray(std)


def _steps(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """One tree for scoring: feature, threshold and children of each node, path length at each leaf, and the tree's depth.

    A leaf is its own child, so that all rows can take the same number of steps.
    """
    feat, left, right = (nodes[:, i].astype(np.intp) for i in (1, 3, 4))
    inner, depth = feat >= 0, np.zeros(len(nodes))
    level, deep = np.zeros(1, np.intp), 0
    while True:
        depth[level] = deep
        level = level[inner[level]]
        if not len(level):
            break
        level, deep = np.concatenate([left[level], right[level]]), deep + 1
    here = np.arange(len(nodes))
    children = np.stack([np.where(inner, right, here), np.where(inner, left, here)], axis=1).ravel()
    return np.maximum(feat, 0), nodes[:, 2].copy(), children, depth + np.array([_c(s) for s in nodes[:, 5]]), deep


def _path_lengths(x: np.ndarray, trees: list[tuple]) -> np.ndarray:
    """Mean path length over all trees made ready by :func:`_steps`, vectorised over rows; leaves add c(size)."""
    values, row = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for feat, thr, children, length, deep in trees:
        cur = np.zeros(len(x), np.intp)
        for _ in range(deep):
            cur = children.take(2 * cur + (values.take(row + feat.take(cur)) < thr.take(cur)))
        total += length.take(cur)
    return total / max(len(trees), 1)


class IsolationForestModel:
    """A fitted forest: scaling, tree nodes and the decision-value calibration."""

    def __init__(self, mean, std, psi, trees, offset, raw_min, raw_max, training_rows, flagged_share):
        self.mean, self.std, self.psi, self.trees = list(mean), list(std), int(psi), trees
        self.offset, self.raw_min, self.raw_max = float(offset), float(raw_min), float(raw_max)
        self.training_rows, self.flagged_share = int(training_rows), float(flagged_share)

    def raw_scores(self, features: DataFrame) -> DataFrame:
        """Add ``raw_score`` = -s - offset to every row, scoring in Arrow batches on the executors."""
        spark = features.sparkSession
        bc = spark.sparkContext.broadcast((self.mean, self.std, self.psi, self.trees, self.offset))

        def score(batches):
            mean, std, psi, trees, offset = bc.value
            cpsi, trees = _c(psi), [_steps(nodes) for nodes in trees.values()]
            for pdf in batches:
                x = _scale(pdf, mean, std)
                s = np.power(2.0, -_path_lengths(x, trees) / cpsi) if len(pdf) else np.zeros(0)
                pdf = pdf.copy()
                pdf["raw_score"] = -s - offset
                yield pdf

        schema = T.StructType(features.schema.fields + [T.StructField("raw_score", T.DoubleType())])
        return features.mapInPandas(score, schema)

    def save(self, spark, path: str) -> None:
        rows = [(int(t), *map(float, n)) for t, nodes in self.trees.items() for n in nodes]
        spark.createDataFrame(rows, "tree long, node double, feature double, threshold double, left double, "
                                    "right double, size double").write.mode("errorifexists").parquet(f"{path}/trees")
        meta = {k: getattr(self, k) for k in ("mean", "std", "psi", "offset", "raw_min", "raw_max", "training_rows",
                                               "flagged_share")}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        pdf = spark.read.parquet(f"{path}/trees").toPandas().sort_values(["tree", "node"])
        trees = {int(t): g.drop(columns="tree").to_numpy() for t, g in pdf.groupby("tree")}
        return cls(meta["mean"], meta["std"], meta["psi"], trees, meta["offset"], meta["raw_min"], meta["raw_max"],
                   meta["training_rows"], meta["flagged_share"])


def tree_samples(rows: DataFrame, n: int, psi: int, n_trees: int, seed: int) -> DataFrame:
    """The ``psi`` of ``n`` rows with the smallest seeded hash for each tree, numbered in ``_tree``."""
    # With 3 psi rows expected below the bound (and all rows of a small table), fewer than psi are out of the question.
    bound = min(1.0, 3.0 * psi / max(n, 1))
    unit = (F.abs(F.xxhash64(F.lit(seed), F.col("_tree"), F.col("claim_id"))) % 1_000_000_007) / 1_000_000_007.0
    first = Window.partitionBy("_tree").orderBy("_u", "claim_id")
    # Exploding before the test keeps it in compiled code; a filter on the array of trees is interpreted for each row.
    return (rows.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))).withColumn("_u", unit)
            .filter(F.col("_u") <= bound).withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= psi).drop("_r"))


def train_isolation_forest(features: DataFrame, legit: Column, n_trees: int = 200, max_samples: int = 256,
                           contamination: float = 0.08, seed: int = 42) -> IsolationForestModel:
    """Fit the forest on legitimate rows; calibrate the decision range over all rows.

    Each tree's sample is the ``psi`` legitimate rows with the smallest seeded
    hash for that tree: uniform, without replacement and repeatable. A row
    joins only the trees for which its hash is below a few times the sample's
    share of the table, so the table is never copied once per tree. Trees grow
    in parallel, one pandas group each. The forest itself is bounded (trees x
    2 psi nodes) and is broadcast for scoring.
    """
    spark = features.sparkSession
    rows = features.filter(legit).select("claim_id", *MODEL_FEATURES).cache()
    stats = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in MODEL_FEATURES],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in MODEL_FEATURES],
    ).first()
    n = int(stats["n"])
    psi = min(max_samples, n)
    mean = [float(stats[f"m_{c}"] or 0.0) for c in MODEL_FEATURES]
    std = [float(stats[f"s_{c}"] or 0.0) or 1.0 for c in MODEL_FEATURES]
    limit = int(math.ceil(math.log2(max(psi, 2))))

    picked = tree_samples(rows, n, psi, n_trees, seed)
    mean_b, std_b = mean, std

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        pdf = pdf.sort_values("claim_id")
        x = _scale(pdf, mean_b, std_b)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(x, rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    schema = "tree long, node long, feature long, threshold double, left long, right long, size long"
    forest = picked.groupBy("_tree").applyInPandas(grow, schema).toPandas().sort_values(["tree", "node"])
    trees = {int(t): g.drop(columns="tree").to_numpy(dtype=float) for t, g in forest.groupby("tree")}
    model = IsolationForestModel(mean, std, psi, trees, 0.0, 0.0, 0.0, n, 0.0)
    # With a zero offset raw_score is -s; the offset is the contamination percentile of -s over legitimate rows.
    scored = model.raw_scores(features.withColumn("_legit", F.coalesce(legit, F.lit(False))).select(
        "claim_id", "_legit", *MODEL_FEATURES)).select("_legit", "raw_score").cache()
    good = F.when(F.col("_legit"), F.col("raw_score"))
    found = scored.agg(F.percentile_approx(good, contamination, 1_000_000).alias("offset"),
                       F.min("raw_score").alias("low"), F.max("raw_score").alias("high")).first()
    model.offset = float(found["offset"])
    model.raw_min, model.raw_max = found["low"] - model.offset, found["high"] - model.offset
    model.flagged_share = float(scored.agg(F.avg((good < model.offset).cast("double"))).first()[0] or 0.0)
    scored.unpersist()
    rows.unpersist()
    return model


def anomaly_scores(model: IsolationForestModel, features: DataFrame) -> DataFrame:
    """0-10 score from the calibrated decision value plus the flag uplift."""
    raw = model.raw_scores(features.select("claim_id", "uplift", *MODEL_FEATURES))
    span = max(model.raw_max - model.raw_min, 0.001)
    base = F.round(F.lit(10.0) * (F.lit(1.0) - (F.col("raw_score") - F.lit(model.raw_min)) / F.lit(span)), 2)
    base = F.least(F.greatest(base, F.lit(0.0)), F.lit(10.0))
    out = raw.withColumn("base_score", base).withColumn(
        "fraud_score", F.least(F.lit(10.0), F.col("base_score") + F.col("uplift"))
    )
    action = F.when(F.col("fraud_score") >= 7.5, "blocked").when(F.col("fraud_score") >= 5, "flagged").otherwise("approved")
    return out.select("claim_id", "raw_score", "base_score", "uplift", "fraud_score",
                      (F.col("raw_score") < 0).alias("is_anomaly"), action.alias("action"))


def detection_rate(scored: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    f = scored.join(fraud_ids, "claim_id", "left_semi")
    return f.agg(
        F.count("*").alias("fraud_rows"), F.count_if(F.col("is_anomaly")).alias("detected"),
    ).withColumn("detection_rate", F.when(F.col("fraud_rows") > 0, F.col("detected") / F.col("fraud_rows")))


def decisions_with_model(scores: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Rule scores layered with the model: the model counts when its score is above 3."""
    j = scores.join(model_scores.select("claim_id", F.col("fraud_score").alias("model_score")), "claim_id", "left")
    m = F.coalesce(F.col("model_score"), F.lit(0.0))
    counted = F.when(m > rules.MODEL_FLAG_ABOVE, m)
    score = F.least(F.lit(10.0), F.greatest(F.col("duplicate_score").cast("double"), F.col("velocity_score").cast("double"),
                                            F.col("zone_mismatch_score").cast("double"), counted))
    flags = F.concat(
        rule_flag_types(F.col("duplicate_score"), F.col("velocity_score"), F.col("zone_mismatch_score")),
        F.when(m > rules.MODEL_FLAG_ABOVE, F.array(F.lit("isolation_forest"))).otherwise(F.array().cast("array<string>")),
    )
    return j.select(
        "claim_id", m.alias("model_score"), score.alias("fraud_score"), flags.alias("flag_types"),
        F.coalesce(F.try_element_at(flags, F.lit(1)), F.lit("clean")).alias("check_type"), fraud_action(score).alias("action"),
        (m > 0).alias("ml_powered"),
    )


def layer_on_sweep(scored: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Sweep claims with the forest layered in: the model counts above 3, status from the combined score."""
    from parasol.operators.claims import claim_status

    m = F.coalesce(F.col("_model"), F.lit(0.0))
    rule = F.greatest(F.col("duplicate_score"), F.col("velocity_score"), F.col("zone_mismatch_score")).cast("double")
    score = F.round(F.least(F.lit(10.0), F.greatest(rule, F.when(m > rules.MODEL_FLAG_ABOVE, m))), 2).cast("decimal(4,2)")
    out = scored.join(model_scores.select("claim_id", F.col("fraud_score").alias("_model")), "claim_id", "left")
    return out.withColumns({"fraud_score": score, "model_score": m}).withColumn(
        "status", claim_status(F.col("fraud_score"))).drop("_model")


def flag_outcomes(logs: DataFrame, reviews: DataFrame, t: Column) -> DataFrame:
    """How many of the claims that each flag type was raised on were investigated, and confirmed as fraud, by t.

    Each checked claim also counts once under no flag at all; that row holds
    the confirmed claims which recall compares with. Repeated checks and
    reviews of a claim change nothing.
    """
    checks = logs.filter((F.col("created_at") <= t) & F.col("claim_id").isNotNull())
    none = F.array(F.lit(None).cast("string"))
    types = F.concat(F.coalesce(F.col("flags.type"), none), none)
    raised = checks.select("claim_id", F.explode(types).alias("flag_type")).distinct()
    verdicts = reviews.filter((F.col("reviewed_at") <= t) & F.col("confirmed_fraud").isNotNull()).groupBy("claim_id").agg(
        F.max("confirmed_fraud").alias("_fraud"))
    out = raised.join(verdicts, "claim_id", "left").groupBy("flag_type").agg(
        F.count("*").alias("claims"), F.count("_fraud").alias("investigated"), F.count_if("_fraud").alias("confirmed"))
    known = F.max(F.when(F.col("flag_type").isNull(), F.col("confirmed"))).over(Window.partitionBy())
    return out.withColumns({
        "precision": F.try_divide("confirmed", "investigated"), "recall": F.try_divide(F.col("confirmed"), known),
    }).filter(F.col("flag_type").isNotNull())
