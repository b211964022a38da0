"""Fraud jobs: rule scores, model features, decisions, the isolation forest and its quality."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import fraud
from parasol.plans.zones import _tables
from parasol.session import shared_dir
from parasol.sources.ledger import complete_versions, mark_done, new_version_path
from parasol.sources.tables import Tables


def claim_rule_scores(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate, velocity and zone-mismatch scores of every stored claim."""
    tb = _tables(spark, root)
    return fraud.claim_rule_scores(tb.claims, tb.riders)


def claim_fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """Six model features and the rule flags of every claim."""
    tb = _tables(spark, root)
    return fraud.claim_fraud_features(tb.claims, tb.policies, tb.weather_readings)


def claim_fraud_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Rule-only fraud score, ordered flags, check type and action of every claim."""
    return fraud.claim_fraud_decisions(claim_rule_scores(spark, root))


def confirmed_fraud(tb: Tables) -> DataFrame:
    """Claims an investigation confirmed as fraud, once each."""
    return tb.claim_reviews.filter(F.col("confirmed_fraud")).select("claim_id").distinct()


def fit_forest(tb: Tables, features: DataFrame | None = None) -> tuple[fraud.IsolationForestModel, DataFrame]:
    feats = features if features is not None else fraud.claim_fraud_features(tb.claims, tb.policies, tb.weather_readings)
    # Training reads the features several times (scaling, samples, calibration); compute the look-back once.
    feats = feats.persist()
    labelled = feats.join(confirmed_fraud(tb).withColumn("_fraud", F.lit(True)), "claim_id", "left")
    model = fraud.train_isolation_forest(labelled, F.col("_fraud").isNull())
    return model, feats


def _forest_path(spark: SparkSession, tb: Tables, model_dir: str | None) -> str:
    if model_dir:
        return model_dir
    tag = hashlib.sha1(tb.root.encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/models/forest-{tag}"


def load_or_fit_forest(spark: SparkSession, tb: Tables, model_dir: str | None = None, force: bool = False
                       ) -> tuple[fraud.IsolationForestModel, DataFrame]:
    """The saved forest with its calibration, or a fresh fit saved for the next run (``force`` refits)."""
    path = _forest_path(spark, tb, model_dir)
    feats = fraud.claim_fraud_features(tb.claims, tb.policies, tb.weather_readings)
    saved = complete_versions(spark, path, marker="done")
    if saved and not force:
        return fraud.IsolationForestModel.load(spark, f"{path}/{saved[-1]}"), feats
    model, feats = fit_forest(tb, feats)
    version = new_version_path(path)
    model.save(spark, version)
    mark_done(spark, version)
    return model, feats


def fraud_forest_train(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the isolation forest on legitimate claims, save it with its calibration, and report it."""
    tb = _tables(spark, root)
    model, _ = load_or_fit_forest(spark, tb, model_dir, force=True)
    row = [(len(model.trees), model.psi, model.training_rows, model.flagged_share, model.raw_min, model.raw_max)]
    return spark.createDataFrame(row, "trees int, sample_size int, training_rows bigint, flagged_share double, "
                                      "raw_min double, raw_max double")


def fraud_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Every claim scored 0-10 by the isolation forest plus the flag uplift."""
    tb = _tables(spark, root)
    model, feats = load_or_fit_forest(spark, tb)
    return fraud.anomaly_scores(model, feats)


def fraud_detection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of confirmed fraud claims the forest marks anomalous."""
    tb = _tables(spark, root)
    model, feats = load_or_fit_forest(spark, tb)
    return fraud.detection_rate(fraud.anomaly_scores(model, feats), confirmed_fraud(tb))


def fraud_decisions_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Rule scores layered with the isolation-forest score."""
    tb = _tables(spark, root)
    model, feats = load_or_fit_forest(spark, tb)
    rules = fraud.claim_rule_scores(tb.claims, tb.riders)
    return fraud.decisions_with_model(rules, fraud.anomaly_scores(model, feats))


def fraud_flag_outcomes(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How often each fraud flag was right, by the investigations made until t."""
    tb = _tables(spark, root)
    return fraud.flag_outcomes(tb.fraud_logs, tb.claim_reviews, ts(t))
