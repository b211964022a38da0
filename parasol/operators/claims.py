"""Claims: who is owed what, the periodic sweep, settlement, reviews, replay and what-if runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import DAY_US, HOUR_US, dec, doc_number, money
from parasol.functions.joins import small
from parasol.operators.lookback import Spec, lookback


def live_policies(policies: DataFrame, t: Column) -> DataFrame:
    """Policies in force at t: status exactly 'active', end date not passed, created by t (start not checked)."""
    return policies.filter(
        (F.col("status") == "active") & (F.col("end_date") >= F.to_date(t)) & (F.col("created_at") <= t)
    )


def owed_now(triggers: DataFrame, policies: DataFrame, riders: DataFrame, t: Column,
             group_cols: Sequence[str] = (), zones: DataFrame | None = None, groups: int = 1) -> DataFrame:
    """Live policies in triggered active zones, with the amount the trigger pays.

    ``triggers`` holds one row per zone (and per ``group_cols``, e.g. a
    scenario). Given the ``zones`` table and the number of ``groups``, which
    bound its size, it is broadcast to the policy scan and the policies are
    never shuffled by zone.
    """
    hot = triggers.filter(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("trigger_type") != "none")).select(
        *group_cols, "zone_id", "trigger_type", "payout_ratio", "rainfall_mm", "drop_percentage", "weather_reading_id"
    )
    pol = live_policies(policies, t).select(
        F.col("id").alias("policy_id"), "user_id", "zone_id", "coverage_amount"
    )
    cand = pol.join(small(hot, per=zones, times=groups), "zone_id")
    who = riders.select(F.col("id").alias("user_id"), "full_name", "phone", "upi_id")
    out = cand.join(who, "user_id", "left")
    return out.withColumn("amount", money(F.col("coverage_amount") * F.col("payout_ratio")))


def rule_scores(rows: DataFrame, riders: DataFrame, tie: str = "id", target: str | None = None,
                key: str = "user_id") -> DataFrame:
    """Duplicate, velocity and home-zone mismatch scores of each target row.

    ``rows`` needs user_id, zone_id, trigger_type, created_at and the ``tie``
    column that orders rows of one rider at the same instant. ``key`` is the
    look-back partition (the rider, or a (scenario, rider) pair).
    """
    specs = [
        Spec("_dup_n", rules.DUPLICATE_HOURS * HOUR_US, same=("trigger_type",)),
        Spec("_vel_n", rules.VELOCITY_DAYS * DAY_US),
    ]
    scored = lookback(rows, key, "created_at", tie, specs, target=target)
    home = riders.select(F.col("id").alias("user_id"), F.col("zone_id").alias("_home"))
    scored = scored.join(home, "user_id", "left")
    vel = F.col("_vel_n")
    return (
        scored.withColumn("duplicate_score", F.least(F.col("_dup_n") * 4, F.lit(8)).cast("int"))
        .withColumn(
            "velocity_score",
            F.when(vel > 5, 7).when(vel > 3, 5).when(vel > 1, 2).otherwise(0).cast("int"),
        )
        .withColumn(
            "zone_mismatch_score",
            F.when(F.col("_home").isNotNull() & (F.col("_home") != F.col("zone_id")), 3).otherwise(0).cast("int"),
        )
        .withColumn("rule_score", F.greatest("duplicate_score", "velocity_score", "zone_mismatch_score"))
        .drop("_dup_n", "_vel_n", "_home")
    )


def rule_flag_types(dup: Column, vel: Column, zone: Column) -> Column:
    """Flag names in their fixed order."""
    return F.array_compact(
        F.array(
            F.when(dup > 0, F.lit("duplicate_claim")),
            F.when(vel > 0, F.lit("high_velocity")),
            F.when(zone > 0, F.lit("zone_mismatch")),
        )
    )


def claim_status(score: Column) -> Column:
    return F.when(score > rules.HOLD_ABOVE, "fraud_hold").when(score > rules.PENDING_ABOVE, "pending").otherwise("approved")


def fraud_action(score: Column) -> Column:
    return F.when(score > rules.HOLD_ABOVE, "blocked").when(score > rules.PENDING_ABOVE, "flagged").otherwise("approved")


def score_new_claims(new: DataFrame, stored: DataFrame, riders: DataFrame, t_min: Column, t_max: Column,
                     group_col: str | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Rule-score new claims against the stored ledger and each other.

    A new claim's earlier claims are the rider's stored claims created up to
    its time, plus new claims at an earlier time or at the same time on a
    smaller policy id. Only stored rows within the longest look-back before
    ``t_min`` are read. With ``group_col`` (what-if scenarios, given as the
    short list ``groups``) every group sees the stored history but not the
    other groups' new claims.
    """
    lo = t_min - F.expr(f"INTERVAL {rules.VELOCITY_DAYS} DAYS")
    hist = stored.filter((F.col("created_at") > lo) & (F.col("created_at") <= t_max)).select(
        "user_id", "zone_id", "trigger_type", "created_at",
        F.struct(F.lit(0).alias("k"), F.col("id").alias("o")).alias("_tie"),
        F.lit(False).alias("_new"),
    )
    fresh = new.withColumn("_tie", F.struct(F.lit(1).alias("k"), F.col("policy_id").alias("o"))).withColumn(
        "_new", F.lit(True)
    )
    key = "user_id"
    if group_col:
        hist = hist.withColumn(group_col, F.explode(F.array(*[F.lit(g) for g in groups])))
        key = "_gkey"
        fresh = fresh.withColumn(key, F.struct(group_col, "user_id"))
        hist = hist.withColumn(key, F.struct(group_col, "user_id"))
    both = fresh.unionByName(hist, allowMissingColumns=True)
    out = rule_scores(both, riders, tie="_tie", target="_new", key=key).drop("_tie", "_new")
    return out.drop("_gkey") if group_col else out


def sweep(owed: DataFrame, stored: DataFrame, riders: DataFrame, t: Column) -> DataFrame:
    """New claims of one sweep at t: suppression, amounts, rule scores, status and claim numbers."""
    recent = stored.filter(
        (F.col("created_at") > t - F.expr(f"INTERVAL {rules.SUPPRESS_HOURS} HOURS")) & (F.col("created_at") <= t)
    ).select("policy_id", "trigger_type")
    cand = owed.join(recent, ["policy_id", "trigger_type"], "left_anti")
    is_rain = F.col("trigger_type") == "rainfall"
    new = cand.select(
        "policy_id", "user_id", "zone_id", "trigger_type",
        F.when(is_rain, F.col("rainfall_mm").cast("decimal(8,2)")).otherwise(F.col("drop_percentage").cast("decimal(8,2)")).alias("trigger_value"),
        F.when(is_rain, dec(rules.RAIN_TRIGGER_MM, 8, 2)).otherwise(dec(rules.DROP_TRIGGER_PCT, 8, 2)).alias("trigger_threshold"),
        F.col("amount").alias("claim_amount"),
        F.col("weather_reading_id").alias("weather_data_id"),
        t.alias("created_at"),
    )
    scored = score_new_claims(new, stored, riders, t, t)
    score = F.least(F.lit(10), F.col("rule_score")).cast("decimal(4,2)")
    out = scored.withColumn("fraud_score", score)
    return out.select(
        doc_number("CLM", t, F.col("policy_id"), F.col("trigger_type"), t).alias("claim_number"),
        "policy_id", "user_id", "zone_id", "trigger_type", "trigger_value", "trigger_threshold", "claim_amount",
        "fraud_score", claim_status(F.col("fraud_score")).alias("status"),
        "duplicate_score", "velocity_score", "zone_mismatch_score", "weather_data_id", "created_at",
    )


def settle_payouts(claims: DataFrame, payouts: DataFrame, riders: DataFrame, t: Column) -> DataFrame:
    """One completed UPI payout for each approved claim that has none yet (any status)."""
    due = claims.filter((F.col("status") == "approved") & (F.col("created_at") <= t)).select(
        F.col("id").alias("claim_id"), "user_id", F.col("claim_amount").alias("amount")
    )
    paid = payouts.filter(F.col("created_at") <= t).select("claim_id")
    due = due.join(paid, "claim_id", "left_anti")
    upi = riders.select(F.col("id").alias("user_id"), "upi_id")
    out = due.join(upi, "user_id", "left")
    return out.select(
        "claim_id", doc_number("PAY", t, F.col("claim_id")).alias("payout_number"), "user_id", "amount", "upi_id",
        F.lit("upi").alias("payment_method"), F.lit("completed").alias("status"), t.alias("initiated_at"),
    )


def retry_payouts(claims: DataFrame, payouts: DataFrame, riders: DataFrame, t: Column) -> DataFrame:
    """A new payout for each approved or paid claim whose payouts have all failed.

    Any other payout, one without status too, may still bring the money.
    """
    tried = payouts.filter(F.col("created_at") <= t).groupBy("claim_id").agg(
        F.count("*").alias("failed_attempts"), F.count_if(F.col("status") == "failed").alias("_failed")
    ).filter(F.col("failed_attempts") == F.col("_failed")).drop("_failed")
    due = claims.filter(F.col("status").isin("approved", "paid") & (F.col("created_at") <= t)).select(
        F.col("id").alias("claim_id"), "user_id", F.col("claim_amount").alias("amount")).join(tried, "claim_id")
    return due.join(riders.select(F.col("id").alias("user_id"), "upi_id"), "user_id", "left").select(
        "claim_id", doc_number("PAY", t, F.col("claim_id"), F.lit("retry"), t).alias("payout_number"), "user_id", "amount", "upi_id",
        F.lit("upi").alias("payment_method"), F.lit("completed").alias("status"), t.alias("initiated_at"), "failed_attempts")


def payout_rows(settled: DataFrame, t: Column) -> DataFrame:
    """Ledger rows for settled payouts; the id is a hash of the payout number."""
    return settled.select(
        F.abs(F.xxhash64("payout_number")).alias("id"), "payout_number", "claim_id", "user_id", "amount",
        "payment_method", "upi_id", F.lit(None).cast("string").alias("gateway_ref"), "status", "initiated_at",
        t.alias("completed_at"), F.lit(None).cast("string").alias("failure_reason"), F.lit(True).alias("is_simulated"),
        t.alias("created_at"),
    )


def apply_claim_reviews(claims: DataFrame, reviews: DataFrame, t: Column) -> tuple[DataFrame, DataFrame]:
    """(winning decision per claim, refused decisions). The latest accepted decision wins."""
    from parasol.functions.rules import REVIEW_STATUSES

    dec_ = reviews.filter(F.col("reviewed_at") <= t).dropDuplicates()
    known = claims.select(F.col("id").alias("claim_id"), F.lit(True).alias("_known"))
    tagged = dec_.join(known, "claim_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), "unknown_claim").when(~F.col("status").isin(*REVIEW_STATUSES), "bad_status"),
    )
    ok = tagged.filter(F.col("reason").isNull())
    best = ok.groupBy("claim_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "status", "rejected_reason")).alias("_w")
    )
    won = best.select("claim_id", F.col("_w.status").alias("status"), F.col("_w.rejected_reason").alias("rejected_reason"),
                      F.col("_w.review_id").alias("review_id"), F.col("_w.reviewed_at").alias("reviewed_at"))
    refused = tagged.filter(F.col("reason").isNotNull()).select("review_id", "claim_id", "status", "reason")
    return won, refused


def claim_changes(claims: DataFrame, payouts: DataFrame, t: Column, decisions: DataFrame | None = None) -> DataFrame:
    """The claims that reviewer decisions or completed payouts change, as whole rows in their new state.

    A decision overwrites status and rejected_reason, even with NULL. An
    approved claim with a payout is paid since its newest payout.
    """
    paid = payouts.filter(F.col("status") == "completed").groupBy(F.col("claim_id").alias("id")).agg(
        F.max("initiated_at").alias("_paid"))
    if decisions is None:
        touched = paid.withColumn("_d", F.lit(None).cast("struct<status:string,rejected_reason:string>"))
    else:
        touched = decisions.select(F.col("claim_id").alias("id"), F.struct("status", "rejected_reason").alias("_d")).join(
            paid, "id", "full")
    decided = F.col("_d").isNotNull()
    status = F.when(decided, F.col("_d.status")).otherwise(F.col("status"))
    settles = F.col("_paid").isNotNull() & (
        (status == "approved") | ((status == "paid") & (F.coalesce(F.col("approved_at") < F.col("_paid"), F.lit(True)))))
    new = {
        "status": F.when(settles, F.lit("paid")).otherwise(status),
        "rejected_reason": F.when(decided, F.col("_d.rejected_reason")).otherwise(F.col("rejected_reason")),
        "approved_at": F.when(settles, F.col("_paid")).otherwise(F.col("approved_at")),
    }
    j = claims.join(touched, "id").withColumns({f"_new_{c}": v for c, v in new.items()})
    same = F.lit(True)
    for c in new:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    return j.filter(~same).select(*[
        F.col(f"_new_{c}").alias(c) if c in new else t.alias(c) if c == "updated_at" else F.col(c) for c in claims.columns])


def made_by_sweep() -> Column:
    """Whether a claim has the number that the sweep gives to this policy, trigger and instant."""
    at = F.col("created_at")
    return F.col("claim_number").eqNullSafe(doc_number("CLM", at, F.col("policy_id"), F.col("trigger_type"), at))


def fraud_flag_structs(new: DataFrame) -> Column:
    """Stored flag list of scored claims: {type, score, detail}, the rules in fixed order and then the model's, if any."""
    def flag(name: str, score: Column, detail: str) -> Column:
        return F.when(score > 0, F.struct(F.lit(name).alias("type"), score.cast("double").alias("score"),
                                          F.lit(detail).alias("detail")))

    return F.array_compact(F.array(
        flag("duplicate_claim", F.col("duplicate_score"), "same trigger type claimed within 6 hours"),
        flag("high_velocity", F.col("velocity_score"), "several claims within 7 days"),
        flag("zone_mismatch", F.col("zone_mismatch_score"), "claim zone differs from home zone"),
        flag("isolation_forest", _model_flag(new), "unusual among past claims"),
    ))


def _model_flag(new: DataFrame) -> Column:
    """The model's score where it counts as a flag; NULL without a model."""
    if "model_score" not in new.columns:
        return F.lit(None).cast("double")
    return F.when(F.col("model_score") > rules.MODEL_FLAG_ABOVE, F.col("model_score"))


def fraud_log_rows(new: DataFrame, t: Column) -> DataFrame:
    """One fraud check log row per new claim: first flag type or clean, score, flags, action and inputs."""
    flags = fraud_flag_structs(new)
    inputs = F.to_json(F.struct("duplicate_score", "velocity_score", "zone_mismatch_score", "claim_amount", "trigger_type"))
    return new.select(
        F.abs(F.xxhash64(F.concat(F.col("claim_number"), F.lit("|check")))).alias("id"),
        F.abs(F.xxhash64("claim_number")).alias("claim_id"), "claim_number", "user_id",
        F.coalesce(F.try_element_at(flags, F.lit(1))["type"], F.lit("clean")).alias("check_type"),
        F.col("fraud_score").alias("risk_score"), flags.alias("flags"), inputs.alias("raw_features"),
        F.when(_model_flag(new).isNotNull(), F.to_json(F.struct(_model_flag(new).alias("fraud_score")))).alias("model_output"),
        fraud_action(F.col("fraud_score")).alias("action_taken"),
        t.alias("created_at"),
    )
