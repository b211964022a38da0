"""Rider trust: tiers, events, the clamped score fold, profiles and leaderboards.

The score moves by ``new = clamp(old + change, 0, 100)`` at every event, so a
running sum is wrong and the events of a rider must be folded in order. A
clamp-add step is a function ``x -> min(hi, max(lo, x + a))`` and such
functions compose into the same form. The fold therefore runs in two levels:
each (rider, day) chunk is composed into one (a, lo, hi) triple, the rider's
day triples are folded into each day's starting score, and each chunk is then
replayed from its start. No task ever holds more than one rider-day of events
plus one triple per day of that rider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import DAY_US, micros, dec
from parasol.functions.joins import small
from parasol.operators.claims import live_policies, made_by_sweep

INF = 1_000_000_000


def tier_of(score: Column) -> Column:
    expr = None
    for name, low, _, _ in rules.TRUST_TIERS[:-1]:
        expr = F.when(score >= low, name) if expr is None else expr.when(score >= low, name)
    return expr.otherwise(rules.TRUST_TIERS[-1][0])


def _by_tier(score: Column, pick) -> Column:
    expr = None
    for tier in rules.TRUST_TIERS[:-1]:
        expr = F.when(score >= tier[1], pick(tier)) if expr is None else expr.when(score >= tier[1], pick(tier))
    return expr.otherwise(pick(rules.TRUST_TIERS[-1]))


def trust_tiers(riders: DataFrame, compat: bool = False) -> DataFrame:
    stored = F.nullif(F.col("trust_score"), F.lit(0)) if compat else F.col("trust_score")
    score = F.coalesce(stored, F.lit(rules.TRUST_START))
    out = riders.select(F.col("id").alias("user_id"), score.alias("score"))
    s = F.col("score")
    tiers = rules.TRUST_TIERS
    nxt = None
    for higher, lower in zip(tiers[:-1], tiers[1:]):
        cond = s >= lower[1]
        nxt = F.when(cond, F.struct(F.lit(higher[0]).alias("n"), F.lit(higher[1]).alias("m"))) if nxt is None else \
            nxt.when(cond, F.struct(F.lit(higher[0]).alias("n"), F.lit(higher[1]).alias("m")))
    nxt = F.when(s >= tiers[0][1], F.lit(None).cast("struct<n:string,m:int>")).otherwise(
        nxt.otherwise(F.struct(F.lit(tiers[-2][0]).alias("n"), F.lit(tiers[-2][1]).alias("m")))
    )
    return out.withColumn("_next", nxt).select(
        "user_id", F.col("score").cast("int").alias("score"), tier_of(s).alias("tier"),
        _by_tier(s, lambda t: F.lit(t[2])).cast("int").alias("discount_pct"),
        F.col("_next.n").alias("next_tier"), (F.col("_next.m") - s).cast("int").alias("points_needed"),
        _by_tier(s, lambda t: F.lit(t[3])).cast("int").alias("perks"),
    )


def claim_change() -> Column:
    """The (change, reason) that a claim implies: a penalty by fraud score, or a small reward if clean and approved or paid."""
    sc = F.coalesce(F.col("fraud_score"), dec("0", 4, 2))
    ok = F.col("status").isin("approved", "paid")
    of = lambda change, reason: F.struct(F.lit(change).alias("change"), F.lit(reason).alias("reason"))
    return (F.when(sc >= 7.5, of(-25, "claim_blocked_fraud")).when(sc >= 5, of(-15, "fraud_flag_detected"))
            .when(sc >= 3, of(-5, "suspicious_activity")).when(ok, of(2, "legitimate_claim_approved")))


def claim_trust_events(claims: DataFrame, *keep: Column) -> DataFrame:
    """One row for each claim that changes its rider's score; ``keep`` adds columns of the claims."""
    return claims.select(
        F.col("id").alias("claim_id"), "user_id", "created_at", claim_change().alias("_c"), *keep
    ).filter(F.col("_c").isNotNull()).select(
        "claim_id", "user_id", "created_at", "_c.change", "_c.reason", *[F.col(n) for n in _names(claims, keep)])


def _names(claims: DataFrame, columns: tuple[Column, ...]) -> list[str]:
    return claims.select(*columns).columns if columns else []


def _step(a: Column, lo: Column, hi: Column, c: Column) -> Column:
    return F.struct(
        (a + c).alias("a"),
        F.least(F.greatest(lo + c, F.lit(0)), F.lit(100)).alias("lo"),
        F.greatest(F.least(hi + c, F.lit(100)), F.lit(0)).alias("hi"),
    )


def fold_scores(starts: DataFrame, events: DataFrame, order: list[str], chunk_us: int = DAY_US
                ) -> tuple[DataFrame, DataFrame]:
    """Fold ordered score changes into clamped scores.

    ``starts``: user_id, start. ``events``: user_id, change, ``order`` columns
    (the first is the event time), plus any payload columns. Returns
    (history: one row per event with old_score and new_score, final: user_id,
    old_score, new_score, events). Events of riders not in ``starts`` are dropped.
    """
    ev = events.join(starts.select("user_id"), "user_id", "left_semi").withColumn(
        "_c", F.floor(micros(F.col(order[0])) / chunk_us)
    )
    payload = [c for c in ev.columns if c not in ("user_id", "_c")]
    item = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    chunks = ev.groupBy("user_id", "_c").agg(F.sort_array(F.collect_list(item)).alias("_e"))
    ident = F.struct(F.lit(0).cast("long").alias("a"), F.lit(-INF).cast("long").alias("lo"), F.lit(INF).cast("long").alias("hi"))
    chunks = chunks.withColumn(
        "_f", F.aggregate("_e", ident, lambda acc, e: _step(acc["a"], acc["lo"], acc["hi"], e["change"].cast("long")))
    )
    per_user = chunks.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("_c", "_f"))).alias("_days")
    ).join(starts, "user_id")
    init = F.struct(F.col("start").cast("long").alias("x"), F.array().cast("array<struct<_c:bigint,x:bigint>>").alias("s"))
    walked = per_user.withColumn(
        "_w",
        F.aggregate(
            "_days", init,
            lambda acc, d: F.struct(
                F.least(F.greatest(acc["x"] + d["_f"]["a"], d["_f"]["lo"]), d["_f"]["hi"]).alias("x"),
                F.array_append(acc["s"], F.struct(d["_c"].alias("_c"), acc["x"].alias("x"))).alias("s"),
            ),
        ),
    )
    day_starts = walked.select("user_id", F.explode("_w.s").alias("_d")).select(
        "user_id", F.col("_d._c").alias("_c"), F.col("_d.x").alias("_x0")
    )
    replay = chunks.join(day_starts, ["user_id", "_c"])
    elem = replay.schema["_e"].dataType.elementType
    out_t = "array<struct<" + ",".join(
        [f"`{f.name}`:{f.dataType.simpleString()}" for f in elem.fields] + ["old_score:int", "new_score:int"]
    ) + ">>"

    def push(acc, e):
        new = F.least(F.greatest(acc["x"] + e["change"], F.lit(0)), F.lit(100)).cast("long")
        row = F.struct(*[e[f.name].alias(f.name) for f in elem.fields],
                       acc["x"].cast("int").alias("old_score"), new.cast("int").alias("new_score"))
        return F.struct(new.alias("x"), F.array_append(acc["h"], row).alias("h"))

    replay = replay.withColumn(
        "_r", F.aggregate("_e", F.struct(F.col("_x0").alias("x"), F.array().cast(out_t).alias("h")), push)
    )
    history = replay.select("user_id", F.explode("_r.h").alias("_h")).select("user_id", "_h.*")
    final = walked.select(
        "user_id", F.col("start").cast("int").alias("old_score"), F.col("_w.x").cast("int").alias("new_score")
    ).join(ev.groupBy("user_id").agg(F.count("*").cast("int").alias("events")), "user_id")
    return history, final


def start_scores(riders: DataFrame, compat: bool = False) -> DataFrame:
    """Starting score of each rider: the stored score, 50 when unset (0 stays 0).

    ``compat=True`` also reads a stored 0 as unset, so it starts from 50 too.
    """
    stored = F.nullif(F.col("trust_score"), F.lit(0)) if compat else F.col("trust_score")
    return riders.select(F.col("id").alias("user_id"), F.coalesce(stored, F.lit(rules.TRUST_START)).alias("start"))


def weekly_events(riders: DataFrame, policies: DataFrame, claims: DataFrame, t: Column) -> DataFrame:
    """Monday events: +5 for a claim-free week with live cover, then +10 for an auto-renewal starting today."""
    covered = live_policies(policies, t).select("user_id").distinct()
    recent = claims.filter(
        (F.col("created_at") > t - F.expr(f"INTERVAL {rules.VELOCITY_DAYS} DAYS")) & (F.col("created_at") <= t)
    ).select("user_id").distinct()
    free = covered.join(recent, "user_id", "left_anti").select(
        "user_id", F.lit(5).alias("change"), F.lit("claim_free_week").alias("reason"), F.lit(0).alias("seq")
    )
    renew = policies.filter(F.col("auto_renew") & (F.col("start_date") == F.to_date(t))).select("user_id").distinct().select(
        "user_id", F.lit(10).alias("change"), F.lit("policy_renewed").alias("reason"), F.lit(1).alias("seq")
    )
    return free.unionByName(renew).withColumn("at", t)


def _new_events(events: DataFrame, recorded: DataFrame | None) -> DataFrame:
    return events if recorded is None else events.join(recorded.select("event_key").distinct(), "event_key", "left_anti")


def weekly_trust_update(riders: DataFrame, policies: DataFrame, claims: DataFrame, t: Column, compat: bool = False,
                        recorded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(summary per rewarded rider, history rows). At most two events per rider, applied in order.

    Events whose ``event_key`` is in ``recorded`` have been applied before and are left out.
    """
    key = F.concat_ws("|", F.col("user_id").cast("string"), F.to_date("at").cast("string"), F.col("reason"))
    ev = _new_events(weekly_events(riders, policies, claims, t).withColumn("event_key", key), recorded).join(
        riders.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    history, final = fold_scores(start_scores(riders, compat), ev, ["at", "seq"])
    rewarded = ev.filter(F.col("reason") == "claim_free_week").select("user_id").withColumn("_free", F.lit(1))
    r = riders.select(F.col("id").alias("user_id"), "claim_free_weeks")
    out = final.join(r, "user_id").join(rewarded, "user_id", "left")
    summary = out.select(
        "user_id", "old_score", "new_score", F.lower(tier_of(F.col("new_score"))).alias("trust_level"),
        (F.coalesce("claim_free_weeks", F.lit(0)) + F.coalesce("_free", F.lit(0))).cast("int").alias("claim_free_weeks"),
        "events",
    )
    hist = history.select(
        "user_id", F.col("at").alias("created_at"), "old_score", "new_score", "change", "reason", "event_key",
        F.struct(F.lit(0).alias("kind"), F.col("seq").cast("bigint").alias("number")).alias("place"),
    )
    return summary, hist


def claim_trust_update(riders: DataFrame, claims: DataFrame, t: Column, compat: bool = False,
                       recorded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(summary per rider with events, history rows) from claims created by t.

    Claims of one instant count by id, and after them those of a sweep by
    policy id. Events whose ``event_key`` is in ``recorded`` are left out.
    """
    swept = made_by_sweep()
    place = F.struct(swept.cast("int").alias("kind"), F.when(swept, F.col("policy_id")).otherwise(F.col("id")).alias("number"))
    key = F.concat(F.lit("claim|"), F.col("id"))
    ev = _new_events(claim_trust_events(claims.filter(F.col("created_at") <= t), place.alias("place"), key.alias("event_key")),
                     recorded)
    history, final = fold_scores(start_scores(riders, compat), ev, ["created_at", "place"])
    summary = final.select(
        "user_id", "old_score", "new_score", F.lower(tier_of(F.col("new_score"))).alias("trust_level"), "events"
    )
    hist = history.select("user_id", "claim_id", "created_at", "old_score", "new_score", "change", "reason", "event_key", "place")
    return summary, hist


def recent_trust_history(history: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("claim_id").desc())
    return history.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k).select(
        "user_id", "position", "claim_id", "created_at", "old_score", "new_score", "change", "reason"
    )


def trust_profile(riders: DataFrame, zones: DataFrame, policies: DataFrame, claims: DataFrame,
                  payouts: DataFrame, compat: bool = False) -> DataFrame:
    tiers = trust_tiers(riders, compat).select("user_id", "score", "tier", "discount_pct")
    pol = policies.groupBy("user_id").agg(F.count_distinct("id").alias("total_policies"))
    cl = claims.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("status") == "paid", F.col("id"))).alias("paid_claims"),
        F.count_distinct(F.when(F.col("status") == "fraud_hold", F.col("id"))).alias("held_claims"),
    )
    pay = payouts.filter(F.col("status") == "completed").groupBy("user_id").agg(F.sum("amount").alias("_rec"))
    if compat:
        # A profile joining policies, claims and payouts on the rider multiplies the payout sum by both counts.
        fan = policies.groupBy("user_id").agg(F.count("*").alias("_np")).join(
            claims.groupBy("user_id").agg(F.count("*").alias("_nc")), "user_id", "full")
        pay = pay.join(fan, "user_id", "left").select(
            "user_id", (F.col("_rec") * F.greatest(F.coalesce("_np", F.lit(1)), F.lit(1))
                        * F.greatest(F.coalesce("_nc", F.lit(1)), F.lit(1))).alias("_rec"))
    z = small(zones.select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name")))
    base = riders.select(
        F.col("id").alias("user_id"), F.col("created_at").alias("member_since"), "claim_free_weeks", "zone_id",
        "total_income_lost",
    ).join(z, "zone_id", "left")
    out = base.join(tiers, "user_id").join(pol, "user_id", "left").join(cl, "user_id", "left").join(pay, "user_id", "left")
    zero = F.lit(0).cast("long")
    rec = F.coalesce("_rec", dec("0", 20, 2))
    lost = F.coalesce("total_income_lost", dec("0", 10, 2))
    npol = F.coalesce("total_policies", zero)
    rate = F.when(lost > 0, F.round(F.lit(100) * rec / lost, 0)).otherwise(F.lit(0)).cast("long")
    return out.select(
        "user_id", "score", "tier", "discount_pct", "member_since",
        F.coalesce("claim_free_weeks", F.lit(0)).cast("int").alias("claim_free_weeks"), "zone_name",
        npol.alias("total_policies"), F.coalesce("paid_claims", zero).alias("paid_claims"),
        F.coalesce("held_claims", zero).alias("held_claims"), rec.cast("decimal(14,2)").alias("total_recovered"),
        lost.alias("total_lost"), rate.alias("recovery_rate"),
        (rec - F.lit(75) * npol).cast("decimal(14,2)").alias("net_benefit"),
    )


def trust_leaderboard(riders: DataFrame, zones: DataFrame, k: int = 10, admin_phone: str = rules.ADMIN_PHONE) -> DataFrame:
    cand = riders.filter((F.col("phone") != admin_phone) & F.col("is_active"))
    keys = [F.col("trust_score").desc_nulls_first(), F.col("id").asc()]
    top = cand.orderBy(*keys).limit(k)
    z = small(zones.select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name")))
    # Ranked within the k rows kept; the limit may cut through a tie.
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("trust_score").desc_nulls_first())).cast("int"))
    return ranked.join(z, "zone_id", "left").select(
        F.col("id").alias("user_id"), "full_name", "platform", "trust_score", "zone_name", "rank"
    )


def trust_distribution(riders: DataFrame, admin_phone: str = rules.ADMIN_PHONE) -> DataFrame:
    s = F.col("trust_score")
    band = (
        F.when(s >= 85, "Elite (85-100)").when(s >= 65, "Trusted (65-84)").when(s >= 45, "Good (45-64)")
        .when(s >= 25, "Building (25-44)").otherwise("New (0-24)")
    )
    return riders.filter(F.col("phone") != admin_phone).groupBy(band.alias("trust_band")).agg(
        F.count("*").alias("rider_count"), F.round(F.avg(s), 0).cast("long").alias("avg_score")
    )


def trust_risk_summary(riders: DataFrame, admin_phone: str = rules.ADMIN_PHONE) -> DataFrame:
    s = F.col("trust_score")
    return riders.filter(F.col("phone") != admin_phone).agg(
        F.count_if(s < 25).alias("high_risk_riders"),
        F.count_if((s >= 25) & (s <= 44)).alias("medium_risk_riders"),
        F.count_if(s >= 45).alias("low_risk_riders"),
        F.round(F.avg(s), 0).cast("long").alias("platform_avg_trust"),
    )
