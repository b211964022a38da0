"""Weekly pricing and hourly cover jobs at an evaluation instant ``t``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import pricing
from parasol.plans.zones import _tables, latest_weather
from parasol.sources import ledger
from parasol.sources.current import CurrentTables
from parasol.sources.tables import Tables


def book_inputs(tb: Tables, t) -> DataFrame:
    """Exact pricing inputs for every rider with a known home zone, at the default cover."""
    return pricing.premium_inputs(pricing.quote_requests(tb.riders), tb.riders, tb.zones, latest_weather(tb, t),
                                  tb.claims, ts(t))


def premium_features(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The seven weekly-premium features per rider with a home zone."""
    return pricing.premium_features(book_inputs(_tables(spark, root), t))


def formula_premium(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly premium by the fallback formula."""
    out = pricing.formula_premium(book_inputs(_tables(spark, root), t))
    return out.select("user_id", "zone_id", "base_premium", "risk_component", "discount", "premium")


def actuarial_premium(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The noise-free rate card the premium model learns."""
    return pricing.actuarial_premium(book_inputs(_tables(spark, root), t))


def weekly_quote(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The weekly quote shown to riders, priced by the formula."""
    return pricing.weekly_quote(book_inputs(_tables(spark, root), t))


def hourly_quotes(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Three on-demand cover packages per rider."""
    tb = _tables(spark, root)
    return pricing.hourly_quotes(tb.riders, tb.zones, latest_weather(tb, t))


def active_hourly_cover(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly covers live at t with minutes remaining."""
    return pricing.active_hourly_cover(_tables(spark, root).hourly_covers, ts(t))


def hourly_cover_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Each rider's newest hourly covers with zone name and status after expiry."""
    tb = _tables(spark, root)
    return pricing.hourly_cover_history(tb.hourly_covers, tb.zones, ts(t), k)


def hourly_cover_settlement(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly covers paid in full by a 60 mm reading inside their window."""
    tb = _tables(spark, root)
    return pricing.settle_hourly_cover(tb.hourly_covers, tb.weather_readings, ts(t))


def policy_renewal(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A new week of cover for riders whose auto-renewing policy ended yesterday, or why they get none."""
    tb = _tables(spark, root)
    return pricing.renew_policies(tb.policies, tb.riders, tb.zones, latest_weather(tb, t), tb.claims, ts(t))


def enrolment_inputs(tb: Tables, requests: DataFrame, t) -> DataFrame:
    """Pricing inputs for policy requests (user_id, zone_id or NULL for home, cover or NULL)."""
    req = requests.select("user_id", "seq", F.col("zone_id").alias("target_zone"), F.col("coverage_amount").alias("cover"))
    return pricing.premium_inputs(req, tb.riders, tb.zones, latest_weather(tb, t), tb.claims, ts(t))


def _sell(tb: CurrentTables, sold: DataFrame, t) -> None:
    """Append the sold policies, then the charge of every policy in the ledger that has none yet.

    A run stopped between the two leaves policies without a charge; the next
    sale of any kind in the folder adds what is missing.
    """
    ledger.append_ledger(pricing.new_policy_rows(sold, ts(t)), tb.path_of("policies"), "policy_number")
    ledger.append_ledger(pricing.premium_charge_rows(tb.made("policies")), tb.path_of("premium_charges"), "policy_id")


def run_policy_enrolment(spark: SparkSession, root: str, requests: DataFrame, out_dir: str,
                         t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Admit policy requests (user_id, seq, zone_id or NULL, coverage_amount or NULL); append policies and charges.

    A policy that an earlier run issued counts as live if its week touches the
    new one, so reruns and runs on other days never sell a rider a second
    policy for the same days. Returns the decisions, refused rows with their
    reason.
    """
    tb = CurrentTables(spark, root, out_dir)
    decisions = pricing.admit_policies(requests.select("user_id", "seq"), enrolment_inputs(tb, requests, t),
                                       _held_policies(tb, t), ts(t)).checkpoint()
    _sell(tb, decisions.filter(F.col("decision") == "admitted"), t)
    return decisions


def _held_policies(tb: CurrentTables, t) -> DataFrame:
    """Policies, with those that jobs sold for a week starting up to 7 days after ``t`` counting from ``t`` on."""
    soon = F.col("start_date") <= F.date_add(F.to_date(ts(t)), 7)
    return tb.added_early("policies", F.when(soon, ts(t)).otherwise(F.col("created_at")), "created_at")


def run_policy_renewal(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Renew the policies due at t; append the new policies and their charges.

    Returns the decisions. A rider renewed by an earlier run at t has a live
    policy by now, so a rerun refuses them and adds only charges that are missing.
    """
    tb = CurrentTables(spark, root, out_dir)
    decisions = policy_renewal(spark, tb.with_table("policies", _held_policies(tb, t)), t).checkpoint()
    _sell(tb, decisions.filter(F.col("decision") == "renewed"), t)
    return decisions


def run_hourly_cover_activation(spark: SparkSession, root: str, requests: DataFrame, out_dir: str,
                                t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Admit on-demand requests (user_id, hours, seq) and append the new covers.

    Covers that earlier runs sold count as live, so a rider never holds two at
    once, whatever the order of the runs.
    """
    tb = CurrentTables(spark, root, out_dir)
    longest = F.make_dt_interval(hours=F.lit(max(h for h, _ in rules.HOURLY_PACKAGES)))
    start = F.when(F.col("activated_at") < ts(t) + longest, ts(t)).otherwise(F.col("activated_at"))
    quotes = pricing.hourly_quotes(tb.riders, tb.zones, latest_weather(tb, t))
    decisions = pricing.activate_hourly_cover(requests, tb.added_early("hourly_covers", start, "created_at", "activated_at"),
                                              quotes, tb.zones, tb.riders, ts(t)).checkpoint()
    rows = decisions.filter(F.col("decision") == "admitted").select(
        F.abs(F.xxhash64(F.col("user_id"), F.col("activated_at"))).alias("id"), "user_id", "zone_id", "duration_hours",
        "premium_paid", "coverage_amount", "activated_at", "expires_at", F.lit("active").alias("status"),
        F.lit(False).alias("triggered"), F.lit(None).cast("decimal(10,2)").alias("payout_amount"),
        F.col("activated_at").alias("created_at"),
    )
    ledger.append_ledger(rows, tb.path_of("hourly_covers"), ["user_id", "activated_at"])
    return decisions


def run_hourly_cover_advance(spark: SparkSession, root: str, cancels: DataFrame, out_dir: str,
                             t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply owner cancels and expiry at t; write the new cover snapshot as a version; return refused cancels."""
    tb = CurrentTables(spark, root, out_dir)
    covers = tb.hourly_covers
    status, refused = pricing.advance_hourly_cover(covers, cancels, ts(t))
    refused = refused.checkpoint()
    moved = status.filter("changed").select(F.col("cover_id").alias("id"), F.col("status").alias("_new"))
    tb.change("hourly_covers", covers.join(moved, "id").withColumn("status", F.col("_new")).select(*covers.columns), t)
    return refused


def run_hourly_cover_settlement(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pay qualifying covers once: append to the settlement ledger (keyed by cover) and write a cover snapshot."""
    tb = CurrentTables(spark, root, out_dir)
    path = tb.path_of("cover_settlements")
    due = pricing.settle_hourly_cover(tb.hourly_covers, tb.weather_readings, ts(t)).withColumn("settled_at", ts(t))
    added = ledger.append_ledger(due, path, "cover_id")
    settled = ledger.read_ledger(spark, path)
    paid = (due.limit(0) if settled is None else settled).select(F.col("cover_id").alias("id"), F.col("payout_amount").alias("_paid"))
    covers = tb.hourly_covers
    unmarked = ~(F.col("triggered").eqNullSafe(F.lit(True)) & F.col("payout_amount").eqNullSafe(F.col("_paid")))
    changes = covers.join(paid, "id").filter(unmarked).withColumns({"triggered": F.lit(True), "payout_amount": F.col("_paid")})
    tb.change("hourly_covers", changes.select(*covers.columns), t)
    return added
