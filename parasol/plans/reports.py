"""Report jobs over the portfolio tables at an evaluation instant ``t``.

Rows created after ``t`` are hidden wherever a report says so; every job
takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import reports, riders
from parasol.operators.reports import created_by
from parasol.plans.zones import _tables, latest_weather
from parasol.sources import ledger


def rider_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every rider with home zone name, flood risk, multiplier and role."""
    tb = _tables(spark, root)
    return reports.rider_profiles(tb.riders, tb.zones)


def rider_claim_summary(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per rider: claim counts by status, claims filed and the amount received."""
    tb = _tables(spark, root)
    return reports.rider_claim_summary(tb.riders, created_by(tb.claims, ts(t)))


def rider_recent_claims(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Each rider's five newest claim lines with zone name and payout."""
    tb = _tables(spark, root)
    return reports.rider_recent_claims(created_by(tb.claims, ts(t)), tb.zones, created_by(tb.payouts, ts(t)), k)


def claim_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every claim line with zone, policy number, cover and payout."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.claim_history(created_by(tb.claims, c), tb.zones, created_by(tb.policies, c),
                                 created_by(tb.payouts, c))


def search_claims(spark: SparkSession, root: str, status: str | None = "pending", zone_id: int | None = 101,
                  page: int = 2, limit: int = 20) -> DataFrame:
    """One page of the admin claim search, with the total counted before the joins."""
    tb = _tables(spark, root)
    return reports.search_claims(tb.claims, tb.riders, tb.zones, tb.policies, tb.payouts, status, zone_id, page, limit)


def latest_claims(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ten newest claim lines overall."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.latest_claims(created_by(tb.claims, c), created_by(tb.riders, c), tb.zones,
                                 created_by(tb.payouts, c), k)


def payout_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every payout with claim number, trigger type, zone and the rider's completed total."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.payout_history(created_by(tb.payouts, c), created_by(tb.claims, c), tb.zones)


def policy_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every policy with zone name and its live claim count."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.policy_history(created_by(tb.policies, c), tb.zones, created_by(tb.claims, c))


def admin_overview(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Portfolio headline figures and loss ratio."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.admin_overview(
        created_by(tb.riders, c), created_by(tb.policies, c), created_by(tb.premium_charges, c),
        created_by(tb.claims, c), created_by(tb.payouts, c), c, compat=compat,
    )


def zone_breakdown(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Per-zone riders, active policies, claims, paid amount, latest rain and alert."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.zone_breakdown(tb.zones, created_by(tb.riders, c), created_by(tb.policies, c),
                                  created_by(tb.claims, c), latest_weather(tb, t), compat=compat)


def zone_directory(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active zones with active riders, active policies, current rain and alert."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.zone_directory(tb.zones, created_by(tb.riders, c), created_by(tb.policies, c),
                                  latest_weather(tb, t))


def current_policy(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each rider's newest live policy with days left and urgency."""
    return reports.current_policy(_tables(spark, root).policies, ts(t))


def rider_dashboard(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per rider."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.rider_dashboard(
        created_by(tb.riders, c), tb.zones, created_by(tb.policies, c), created_by(tb.claims, c),
        created_by(tb.payouts, c), created_by(tb.premium_charges, c), latest_weather(tb, t), c,
    )


def daily_metrics_build(spark: SparkSession, root: str, start: date = date(2024, 1, 1),
                        end: date = date(2024, 3, 31)) -> DataFrame:
    """Daily portfolio metrics for every date in [start, end]."""
    tb = _tables(spark, root)
    return reports.daily_metrics(tb.riders, tb.policies, tb.premium_charges, tb.claims, tb.payouts,
                                 tb.weather_readings, start, end)


def payout_reconciliation(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Claims whose payouts disagree with their status or amount, one row per issue."""
    tb = _tables(spark, root)
    c = ts(t)
    return reports.payout_reconciliation(created_by(tb.claims, c), created_by(tb.payouts, c))


def zone_loss_ratio_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Premiums, payouts and loss ratio per zone and week."""
    tb = _tables(spark, root)
    return reports.zone_loss_ratio_weekly(tb.policies, tb.premium_charges, tb.claims, tb.payouts)


def run_daily_metrics_build(spark: SparkSession, root: str, out_path: str, start: date = date(2024, 1, 1),
                            end: date = date(2024, 3, 31)) -> DataFrame:
    """Write a build of the daily metrics table; readers of the builds see the rebuilt dates replaced."""

    df = daily_metrics_build(spark, root, start, end)
    ledger.write_build(df, out_path, ["date"])
    return df


def linked_rider_accounts(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Riders who seem to hold several accounts, with their group's live policies and payouts."""
    tb = _tables(spark, root)
    return riders.linked_accounts(tb.riders, tb.policies, tb.payouts, ts(t))


def fraud_log_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every fraud check up to t, numbered per rider from the newest."""
    return reports.fraud_log_history(created_by(_tables(spark, root).fraud_logs, ts(t)))


def zone_live_claims(spark: SparkSession, root: str, t: datetime | None = None, zone_id: int | None = None) -> DataFrame:
    """Claims that the latest trigger run (or the one at t) created, for all zones or one."""
    tb = _tables(spark, root)
    at = tb.claims.agg(F.max("created_at").cast("string")).first()[0] if t is None else None
    return reports.zone_live_claims(tb.claims, tb.riders, F.lit(at).cast("timestamp") if t is None else ts(t), zone_id)


def cover_retention(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many of each week's new riders buy cover again in every later week, and for how much."""
    return reports.cover_retention(_tables(spark, root).policies, ts(t))
