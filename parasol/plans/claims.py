"""Claim jobs: the sweep, settlement, reviewer decisions and the historical replay.

The query functions return DataFrames and write nothing. ``run_*`` functions
perform the same work and append to ledgers below a folder the caller names,
idempotently: a rerun at the same ``t`` adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import doc_number, to_instant, ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import claims as ops
from parasol.operators import fraud as fraud_ops
from parasol.operators.replay import burn_analysis as burn
from parasol.operators.replay import claims_from_firing, firing_ticks, replay_claims
from parasol.operators.replay import threshold_backtest as backtest
from parasol.operators.replay import zone_trigger_hours as trigger_hours
from parasol.operators.reports import created_by
from parasol.plans.zones import _tables, triggers_at
from parasol.sources import ledger
from parasol.sources.current import CurrentTables
from parasol.sources.tables import Tables
from parasol.streaming.claims import append_claims

SWEEP_COLUMNS = ["claim_number", "policy_id", "user_id", "zone_id", "trigger_type", "trigger_value",
                 "trigger_threshold", "claim_amount", "fraud_score", "status"]


def sweep_at(tb: Tables, t, stored: DataFrame | None = None, model=None) -> DataFrame:
    """New claims of the sweep at t; with an isolation forest ``model`` its score is layered over the rules."""
    c = ts(t)
    stored = created_by(tb.claims if stored is None else stored, c)
    owed = ops.owed_now(triggers_at(tb, t), tb.policies, tb.riders, c, zones=tb.zones)
    new = ops.sweep(owed, stored, created_by(tb.riders, c), c)
    if model is None:
        return new
    new = new.withColumn("claim_id", F.abs(F.xxhash64("claim_number"))).persist()
    lo = c - F.expr("INTERVAL 30 DAYS")
    hist = stored.filter(F.col("created_at") > lo).select(
        "id", "user_id", "policy_id", "trigger_type", "claim_amount", "created_at", "weather_data_id",
        F.struct(F.lit(0).alias("k"), F.col("id").alias("o")).alias("_tie"), F.lit(False).alias("_new"))
    fresh = new.select(
        F.col("claim_id").alias("id"), "user_id", "policy_id", "trigger_type", "claim_amount", "created_at",
        "weather_data_id", F.struct(F.lit(1).alias("k"), F.col("policy_id").alias("o")).alias("_tie"),
        F.lit(True).alias("_new"))
    feats = fraud_ops.claim_fraud_features(fresh.unionByName(hist), tb.policies, tb.weather_readings,
                                           tie="_tie", target="_new")
    return fraud_ops.layer_on_sweep(new, fraud_ops.anomaly_scores(model, feats)).drop("claim_id")


def claim_sweep(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, model=None) -> DataFrame:
    """New fraud-scored claims of the sweep at t (nothing written); rules only unless a forest is given."""
    return sweep_at(_tables(spark, root), t, model=model).select(*SWEEP_COLUMNS)


def claim_replay(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None,
                 step_minutes: int = 30) -> DataFrame:
    """Every claim the 30-minute sweep would have created over [start, end] (default: the week before t)."""
    tb = _tables(spark, root)
    end = to_instant(end or DEFAULT_AS_OF)
    start = to_instant(start or end - timedelta(days=7))
    return replay_claims(tb.zones, tb.weather_readings, tb.volume_readings, tb.policies, tb.riders, tb.claims,
                         start, end, step_minutes)


def threshold_backtest(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None,
                       thresholds: Sequence[tuple] = ((60, 40), (50, 40), (60, 30), (75, 50))) -> DataFrame:
    """What [start, end] (default: the week before t) would have cost under other (rain mm, order drop %) thresholds."""
    tb = _tables(spark, root)
    end = to_instant(end or DEFAULT_AS_OF)
    start = to_instant(start or end - timedelta(days=7))
    return backtest(thresholds, tb.zones, tb.weather_readings, tb.volume_readings, tb.policies, tb.riders, tb.claims, start, end)


def payout_settlement(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A completed UPI payout for every approved claim with none yet."""
    tb = _tables(spark, root)
    return ops.settle_payouts(tb.claims, tb.payouts, tb.riders, ts(t))


def missed_claims(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Claims of [start, end] (default: the week before t) that no sweep made, as readings came late or a run failed."""
    return _missed(_tables(spark, root), start, end).select(
        "policy_id", F.col("created_at").alias("tick"), "user_id", "zone_id", "trigger_type", "claim_amount", "fraud_score", "status")


def _missed(tb: Tables, start: datetime | None, end: datetime | None) -> DataFrame:
    end = to_instant(end or DEFAULT_AS_OF)
    start = to_instant(start or end - timedelta(days=7))
    firing = firing_ticks(tb.zones, tb.weather_readings, tb.volume_readings, start, end, stored_time=None)
    return claims_from_firing(firing, tb.policies, tb.riders, tb.claims, start, end, zones=tb.zones, later_claims_count=True)


def run_missed_claims(spark: SparkSession, root: str, ledger_dir: str, start: datetime | None = None, end: datetime | None = None
                      ) -> DataFrame:
    """Append the missed claims, each at its own tick, log their checks, and pay the approved ones at ``end``.

    A rerun finds the claims and makes none, and finishes what a stopped run left.
    """
    tb = CurrentTables(spark, root, ledger_dir)
    at = F.col("created_at")
    number = doc_number("CLM", at, F.col("policy_id"), F.col("trigger_type"), at)
    new = _missed(tb, start, end).withColumn("claim_number", number).checkpoint()
    added = append_claims(new, tb.riders, tb.folder, pay=False)
    run_payout_settlement(spark, root, ledger_dir, end or DEFAULT_AS_OF)
    return added


def payout_retry(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A new payout for each claim whose payouts have all failed."""
    tb = _tables(spark, root)
    return ops.retry_payouts(tb.claims, tb.payouts, tb.riders, ts(t))


def claim_review_apply(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Winning reviewer decision per claim."""
    tb = _tables(spark, root)
    won, _ = ops.apply_claim_reviews(tb.claims, tb.claim_reviews, ts(t))
    return won


def run_claim_sweep(spark: SparkSession, root: str, ledger_dir: str, t: datetime = DEFAULT_AS_OF, model=None
                    ) -> dict[str, DataFrame]:
    """Sweep at t and append claims, fraud logs and payouts under ``ledger_dir``.

    Policies sold and claims made by other jobs in this folder count. A rerun
    at the same t derives the same claims, fraud logs and payouts and, since
    every append skips keys already present, adds nothing; a run interrupted
    part-way is completed by the rerun.
    """
    tb = CurrentTables(spark, root, ledger_dir)
    c = ts(t)
    base = tb.folder
    # Claims that a sweep made at t are this one's own (from an earlier, possibly interrupted run). They are derived
    # again, so the keyed appends below fill in whatever is missing.
    stored = tb.claims.filter((F.col("created_at") != c) | ~ops.made_by_sweep())
    new = sweep_at(tb, t, stored, model).persist()
    rows = new.select(
        F.abs(F.xxhash64("claim_number")).alias("id"), "claim_number", "policy_id", "user_id", "zone_id",
        "trigger_type", "trigger_value", "trigger_threshold", "claim_amount",
        F.when(F.col("status") == "approved", F.lit("paid")).otherwise(F.col("status")).alias("status"),
        "fraud_score",
        ops.fraud_flag_structs(new).alias("fraud_flags"),
        "weather_data_id", F.lit(True).alias("auto_generated"),
        F.when(F.col("status") == "approved", c).alias("approved_at"),
        F.lit(None).cast("string").alias("rejected_reason"), "created_at", c.alias("updated_at"),
    )
    upi = tb.riders.select(F.col("id").alias("user_id"), "upi_id")
    settled = rows.filter(F.col("approved_at").isNotNull()).select(
        F.col("id").alias("claim_id"), "user_id", F.col("claim_amount").alias("amount")
    ).join(upi, "user_id", "left").select(
        "claim_id", doc_number("PAY", c, F.col("claim_id")).alias("payout_number"), "user_id", "amount", "upi_id",
        F.lit("upi").alias("payment_method"), F.lit("completed").alias("status"), c.alias("initiated_at"),
    )
    pay = ops.payout_rows(settled, c)
    logs = ops.fraud_log_rows(new, c)
    day = F.to_date(F.col("created_at")).alias("created_date")
    added = {
        "claims": ledger.append_ledger(rows.withColumn("created_date", day), f"{base}/claims", "claim_number",
                                       ["created_date"], key_in_partition=True),
        "fraud_logs": ledger.append_ledger(logs.withColumn("created_date", day), f"{base}/fraud_logs", "claim_number",
                                           ["created_date"], key_in_partition=True),
        "payouts": ledger.append_ledger(pay.withColumn("created_date", day), f"{base}/payouts", "payout_number",
                                        ["created_date"], key_in_partition=True),
    }
    new.unpersist()
    return added


def run_payout_settlement(spark: SparkSession, root: str, ledger_dir: str, t: datetime = DEFAULT_AS_OF
                          ) -> dict[str, DataFrame]:
    """Settle approved claims into the payout ledger and write the claims as a new snapshot.

    Claims are taken as reviewers and other jobs left them. A claim with any
    payout in the ledger is settled, whenever that payout was made, so runs at
    any instants and in any order pay it once.
    """
    tb = CurrentTables(spark, root, ledger_dir)
    added = _settle(tb, tb.claims, t)
    return {"payouts": added, "claims": tb.change("claims", ops.claim_changes(tb.claims, tb.made("payouts"), ts(t)), t)}


def run_payout_retry(spark: SparkSession, root: str, ledger_dir: str, t: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Pay again where every payout has failed; the failed ones stay as they are, and the claims count as paid since t.

    A rerun finds the new payouts and adds nothing.
    """
    tb = CurrentTables(spark, root, ledger_dir)
    due = ops.retry_payouts(tb.claims, tb.added_early("payouts", ts(t), "created_at"), tb.riders, ts(t))
    rows = ops.payout_rows(due, ts(t)).withColumn("created_date", F.to_date("created_at"))
    added = ledger.append_ledger(rows, tb.path_of("payouts"), "payout_number", ["created_date"])
    return {"payouts": added, "claims": tb.change("claims", ops.claim_changes(tb.claims, tb.made("payouts"), ts(t)), t)}


def _settle(tb: CurrentTables, claims: DataFrame, t: datetime) -> DataFrame:
    """Pay the approved ones of ``claims`` that have no payout yet."""
    c = ts(t)
    settled = ops.settle_payouts(claims, tb.added_early("payouts", c, "created_at"), tb.riders, c)
    rows = ops.payout_rows(settled, c).withColumn("created_date", F.to_date("created_at"))
    return ledger.append_ledger(rows, tb.path_of("payouts"), "claim_id", ["created_date"])


def run_claim_review_apply(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF
                           ) -> dict[str, DataFrame]:
    """Apply reviewer decisions: payouts for the approvals, a new claims snapshot, and the refused decisions."""
    tb = CurrentTables(spark, root, out_dir)
    won, refused = ops.apply_claim_reviews(tb.claims, tb.claim_reviews, ts(t))
    approved = tb.claims.drop("status").join(
        won.filter(F.col("status") == "approved").select(F.col("claim_id").alias("id"), "status"), "id")
    payouts = _settle(tb, approved, t)
    changes = ops.claim_changes(tb.claims, tb.made("payouts"), ts(t), won)
    return {"claims": tb.change("claims", changes, t), "refused": refused, "payouts": payouts}


def burn_analysis(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each past week's weather and order drops would cost the policy book of t, beside the premiums it pays."""
    tb, c = _tables(spark, root), ts(t)
    seen = [df.filter((F.col("created_at") <= c) & (F.col("recorded_at") <= c)) for df in (tb.weather_readings, tb.volume_readings)]
    return burn(tb.zones, *seen, tb.policies, c)


def zone_trigger_hours(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None
                       ) -> DataFrame:
    """Hours each trigger type held per zone and day on the sweep ticks of [start, end] (default: the week before t)."""
    tb = _tables(spark, root)
    end = to_instant(end or DEFAULT_AS_OF)
    start = to_instant(start or end - timedelta(days=7))
    return trigger_hours(tb.zones, tb.weather_readings, tb.volume_readings, start, end)
