"""The platform's jobs in their daily order, on one shared state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import dec, ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators.claims import live_policies
from parasol.plans import claims, pricing, trust
from parasol.sources import ledger
from parasol.sources.current import CurrentTables


def run_operations(spark: SparkSession, root: str, out_dir: str, cancels: DataFrame, cover_requests: DataFrame,
                   policy_requests: DataFrame, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run every job of a Monday morning at t over the tables and what ``out_dir`` holds; where each rider stands then.

    The jobs are cover cancels and expiry, new covers, cover settlement,
    renewals, enrolment, the claim sweep, reviewer decisions, payouts, and the
    weekly and claim-driven trust updates. Each sees what the ones before it
    changed. A run stopped anywhere is completed by running it again.
    """
    pricing.run_hourly_cover_advance(spark, root, cancels, out_dir, t)
    pricing.run_hourly_cover_activation(spark, root, cover_requests, out_dir, t)
    pricing.run_hourly_cover_settlement(spark, root, out_dir, t)
    pricing.run_policy_renewal(spark, root, out_dir, t)
    pricing.run_policy_enrolment(spark, root, policy_requests, out_dir, t)
    claims.run_claim_sweep(spark, root, out_dir, t)
    claims.run_claim_review_apply(spark, root, out_dir, t)
    claims.run_payout_settlement(spark, root, out_dir, t)
    trust.run_weekly_trust_update(spark, root, out_dir, t)
    trust.run_claim_trust_update(spark, root, out_dir, t)
    return rider_standing(CurrentTables(spark, root, out_dir), t)


def rider_standing(tb: CurrentTables, t: datetime) -> DataFrame:
    """Per rider: live policies, what the jobs run at ``t`` sold, claimed and paid, and the trust score."""
    c = ts(t)

    def per_rider(rows: DataFrame, name: str, value=None) -> DataFrame:
        return rows.groupBy("user_id").agg((F.count("*") if value is None else F.sum(value)).alias(name))

    at_t = F.col("created_at") == c
    settled = ledger.read_ledger(tb.spark, tb.path_of("cover_settlements"))
    covers = (tb.hourly_covers.limit(0).withColumn("settled_at", c) if settled is None else settled).filter(F.col("settled_at") == c)
    out = tb.riders.select(F.col("id").alias("user_id"), "trust_score")
    money = dec("0", 20, 2)
    parts = [
        ("live_policies", F.lit(0), per_rider(live_policies(tb.policies, c), "live_policies")),
        ("premium", money, per_rider(tb.made("policies").filter(at_t), "premium", "weekly_premium")),
        ("new_claims", F.lit(0), per_rider(tb.made("claims").filter(at_t), "new_claims")),
        ("paid_amount", money, per_rider(tb.made("payouts").filter(at_t), "paid_amount", "amount")),
        ("cover_paid", money, per_rider(covers, "cover_paid", "payout_amount")),
    ]
    for _, _, part in parts:
        out = out.join(part, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(name), zero).cast("bigint" if zero is not money else "decimal(20,2)").alias(name)
                                   for name, zero, _ in parts], "trust_score")
