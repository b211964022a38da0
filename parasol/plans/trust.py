"""Trust jobs: tiers, claim and weekly score updates, history, profiles and leaderboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import trust
from parasol.operators.reports import created_by
from parasol.plans.zones import _tables
from parasol.sources import ledger
from parasol.sources.current import CurrentTables
from parasol.sources.ledger import merge_snapshot


def trust_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each rider's tier, discount, next tier, points needed and perks."""
    return trust.trust_tiers(_tables(spark, root).riders)


def claim_trust_events(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The trust change each claim created by t implies."""
    return trust.claim_trust_events(created_by(_tables(spark, root).claims, ts(t)))


def claim_trust_update(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Claim events folded in time order into each rider's clamped score."""
    tb = _tables(spark, root)
    summary, _ = trust.claim_trust_update(tb.riders, tb.claims, ts(t))
    return summary


def recent_trust_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ten newest trust changes of each rider, from the claim-driven update."""
    tb = _tables(spark, root)
    _, history = trust.claim_trust_update(tb.riders, tb.claims, ts(t))
    return trust.recent_trust_history(history, k)


def weekly_trust_update(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The Monday run: claim-free and renewal rewards folded into clamped scores."""
    tb = _tables(spark, root)
    summary, _ = trust.weekly_trust_update(tb.riders, tb.policies, tb.claims, ts(t))
    return summary


def trust_profile(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Per-rider trust profile with recovery rate and net benefit."""
    tb = _tables(spark, root)
    c = ts(t)
    return trust.trust_profile(created_by(tb.riders, c), tb.zones, created_by(tb.policies, c),
                               created_by(tb.claims, c), created_by(tb.payouts, c), compat=compat)


def trust_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top active riders by trust score, ranked with ties sharing a rank."""
    tb = _tables(spark, root)
    return trust.trust_leaderboard(tb.riders, tb.zones, k)


def trust_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Riders per trust band with the rounded mean score."""
    return trust.trust_distribution(_tables(spark, root).riders)


def trust_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Riders at high, medium and low trust risk and the platform mean."""
    return trust.trust_risk_summary(_tables(spark, root).riders)


HISTORY = ("user_id bigint, claim_id bigint, created_at timestamp, old_score int, new_score int, change int, reason string, "
           "event_key string, place struct<kind:int,number:bigint>, claim_free_weeks int, applied_at timestamp, run string")


def _recorded(tb: CurrentTables) -> DataFrame:
    """The trust history of all runs in the folder."""
    held = ledger.read_ledger(tb.spark, tb.path_of("trust_history"))
    return tb.spark.createDataFrame([], HISTORY) if held is None else tb.spark.read.schema(HISTORY).parquet(
        tb.path_of("trust_history"))


def _scored(riders: DataFrame, history: DataFrame) -> DataFrame:
    """Riders whose score differs from where the history has left it, as whole rows with that score.

    The history is what counts: a run that stopped before it wrote the riders
    is made good by the next one, whichever job it is.
    """
    last = history.groupBy(F.col("user_id").alias("id")).agg(
        F.max(F.struct("run", "created_at", "place", "new_score", "claim_free_weeks", "applied_at")).alias("_h"))
    score = F.col("_h.new_score")
    new = {"trust_score": score, "trust_level": F.lower(trust.tier_of(score)), "claim_free_weeks": F.col("_h.claim_free_weeks"),
           "trust_updated_at": F.col("_h.applied_at")}
    stale = ~F.col("trust_updated_at").eqNullSafe(F.col("_h.applied_at")) | ~F.col("trust_score").eqNullSafe(score)
    return riders.join(last, "id").filter(stale).select(*[new[c].alias(c) if c in new else F.col(c) for c in riders.columns])


def _update_scores(tb: CurrentTables, t: datetime, events) -> DataFrame:
    """Fold the events that no earlier run has applied onto the riders' current scores, and write history and riders.

    ``events(riders, recorded)`` gives a summary of riders with events and the history rows to add.
    """
    recorded = _recorded(tb)
    riders, stale = tb.riders, _scored(tb.riders, recorded).checkpoint()
    if not stale.isEmpty():  # a run stopped before it wrote the riders
        riders = merge_snapshot(riders, stale, "id")
    summary, hist = events(riders, recorded)
    weeks = summary.select("user_id", "claim_free_weeks") if "claim_free_weeks" in summary.columns else riders.select(
        F.col("id").alias("user_id"), "claim_free_weeks")
    rows = hist.join(weeks, "user_id", "left").withColumns({"applied_at": ts(t), "run": F.lit(ledger.stamp())})
    if "claim_id" not in rows.columns:
        rows = rows.withColumn("claim_id", F.lit(None).cast("bigint"))
    added = ledger.append_ledger(rows.select(*tb.spark.createDataFrame([], HISTORY).columns), tb.path_of("trust_history"),
                                 "event_key")
    tb.change("riders", _scored(tb.riders, _recorded(tb)), t)
    return added


def run_weekly_trust_update(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the Monday events to the trust history (keyed rider, date, reason) and write a rider snapshot.

    A rerun for the same date finds its events already recorded and adds
    nothing; it writes the snapshot only if the first run didn't get that far.
    Returns the history rows added.
    """
    tb = CurrentTables(spark, root, out_dir)
    return _update_scores(tb, t, lambda riders, recorded: trust.weekly_trust_update(
        riders, tb.policies, tb.claims, ts(t), recorded=recorded))


def run_claim_trust_update(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append one history row per claim event (keyed by claim) and write the rider snapshot; returns rows added."""
    tb = CurrentTables(spark, root, out_dir)
    return _update_scores(tb, t, lambda riders, recorded: trust.claim_trust_update(riders, tb.claims, ts(t), recorded=recorded))
