"""Premium model jobs: train and report, and price the book with the trained model.

Models are kept below the shared folder named by ``spark.checkpoint.dir`` (or
a folder the caller gives) and reused when present, so pricing does not
retrain on every run; ``force=True`` refits.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import models, pricing
from parasol.plans.pricing import book_inputs
from parasol.plans.zones import _tables
from parasol.session import shared_dir
from parasol.sources import ledger
from parasol.sources.tables import Tables


def _model_path(spark: SparkSession, tb: Tables, model_dir: str | None) -> str:
    if model_dir:
        return model_dir
    tag = hashlib.sha1(tb.root.encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/models/premium-{tag}"


def training_rows(tb: Tables) -> DataFrame:
    return models.premium_training_rows(tb.premium_charges, tb.policies, tb.riders, tb.zones, tb.weather_readings,
                                        tb.claims)


def load_or_train(spark: SparkSession, tb: Tables, model_dir: str | None = None, force: bool = False,
                  rounds: int = 200) -> tuple[models.PremiumModel, dict | None]:
    """The newest saved model below the model folder, or a new fit saved as a new version."""
    path = _model_path(spark, tb, model_dir)
    saved = ledger.complete_versions(spark, path, marker="trees")
    if saved and not force:
        return models.PremiumModel.load(spark, f"{path}/{saved[-1]}"), None
    model, report = models.train_premium_model(training_rows(tb), rounds=rounds)
    model.save(spark, ledger.new_version_path(path))
    return model, report


def premium_model_train(spark: SparkSession, root: str, model_dir: str | None = None, rounds: int = 200) -> DataFrame:
    """Fit the boosted-tree premium model on charged premiums; one row of hold-out error and fit."""
    tb = _tables(spark, root)
    _, report = load_or_train(spark, tb, model_dir, force=True, rounds=rounds)
    return spark.createDataFrame([report], "rows bigint, train_rows bigint, test_rows bigint, mae double, r2 double")


def premium_model_predict(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF,
                          model_dir: str | None = None) -> DataFrame:
    """Model price (floor 30) with the model's breakdown, for every rider with a home zone."""
    tb = _tables(spark, root)
    model, _ = load_or_train(spark, tb, model_dir)
    inputs = book_inputs(tb, t)
    return pricing.model_breakdown(inputs, models.predict_premium(model, inputs))


def weekly_quote_with_model(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF,
                            model_dir: str | None = None) -> DataFrame:
    """The weekly quote at the model's price, with the formula's breakdown beside it."""
    tb = _tables(spark, root)
    return pricing.weekly_quote(book_inputs(tb, t), premium_model_predict(spark, tb, t, model_dir))
