"""Replay of the periodic sweep over a period, and what-if flood scenarios.

The sweep at tick T creates a claim for a live policy in a triggered zone
unless that policy and trigger type already have a claim in (T - 4 h, T],
stored or created by an earlier tick. Because suppression depends on earlier
*output*, the replay follows each (policy, type) in time, but by jumps:

1. zone triggers at every tick, by an as-of join of the (zone, tick) grid with
   the readings (the grid is zones x ticks, never policies x ticks);
2. per zone and type one array that tells, for every tick, the next one that
   fires; it is as small as the zones are few and goes to the policies;
3. each policy jumps from claim to claim: to the next firing tick, then over
   the 4 hours that its claim, or a stored one, suppresses;
4. emitted claims are scored with the rule look-backs together with the
   stored history, so scores never feed back into suppression.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import HOUR_US, MINUTE_US, dec, micros, midnight, money, to_instant
from parasol.functions.joins import small
from parasol.operators.asof import asof_join
from parasol.operators.claims import claim_status, live_policies, score_new_claims
from parasol.operators.readings import classify_trigger, normalize_volume


def tick_grid(zones: DataFrame, start: datetime, end: datetime, step_minutes: int) -> DataFrame:
    """One row per active zone and tick in [start, end]."""
    seq = F.sequence(F.lit(to_instant(start)), F.lit(to_instant(end)), F.make_dt_interval(mins=F.lit(step_minutes)))
    return zones.filter(F.col("is_active")).select(F.col("id").alias("zone_id"), F.explode(seq).alias("tick"))


def zone_triggers_at_ticks(grid: DataFrame, weather: DataFrame, volumes: DataFrame,
                           stored_time: str | None = "created_at") -> DataFrame:
    """Trigger status of each (zone, tick) from the readings in force at the tick."""
    w = asof_join(grid, weather, "zone_id", "tick", ["rainfall_mm"], stored=stored_time, prefix="w_")
    vol, _ = normalize_volume(volumes)
    v = asof_join(grid, vol, "zone_id", "tick", ["drop_percentage"], stored=stored_time, prefix="v_")
    both = w.select("zone_id", "tick", F.col("w_rainfall_mm").alias("rainfall_mm"), F.col("w_id").alias("weather_reading_id")).join(
        v.select("zone_id", "tick", F.col("v_drop_percentage").alias("drop_percentage")), ["zone_id", "tick"]
    )
    kind, ratio = classify_trigger(F.col("rainfall_mm"), F.col("drop_percentage"))
    return both.withColumn("trigger_type", kind).withColumn("payout_ratio", ratio)


def next_firing(firing: DataFrame, keys: Sequence[str], ticks: int) -> DataFrame:
    """Per ``keys`` an array ``next``: for each tick from 0 to ``ticks`` the first from there on that fires, or NULL."""
    cells = firing.select(*keys).distinct().withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(ticks))))
    hits = firing.select(*keys, "n", F.col("n").alias("hit"))
    back = Window.partitionBy(*keys).orderBy(F.desc("n"))
    return cells.join(hits, [*keys, "n"], "left").withColumn("next", F.min("hit").over(back)).groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("n", "next"))), lambda x: x["next"]).alias("next"))


def claim_ticks(following: Column, first: Column, last: Column, gap: int, held: Column) -> Column:
    """Ticks from ``first`` to ``last`` at which one policy gets claims.

    ``following`` is a :func:`next_firing` array, ``gap`` how many ticks a
    claim suppresses, and ``held`` has the (start, stop) that each stored
    claim does. Each turn makes a claim or passes a stored one.
    """
    turns = F.sequence(F.lit(0), F.floor((last - first) / gap).cast("int") + F.size(held) + 1)
    start = F.struct(first.cast("int").alias("at"), F.array().cast("array<int>").alias("out"))

    def turn(acc, _):
        tick = F.get(following, acc["at"])
        until = F.array_max(F.transform(F.filter(held, lambda h: (h["start"] <= tick) & (tick < h["stop"])), lambda h: h["stop"]))
        over = tick.isNull() | (tick > last)
        return F.struct(F.when(over, F.lit(None)).otherwise(F.coalesce(until, tick + gap)).cast("int").alias("at"),
                        F.when(over | until.isNotNull(), acc["out"]).otherwise(F.array_append(acc["out"], tick)).alias("out"))

    return F.when(first <= last, F.aggregate(turns, start, turn)["out"])


def firing_ticks(zones: DataFrame, weather: DataFrame, volumes: DataFrame, start: datetime, end: datetime,
                 step_minutes: int = rules.SWEEP_MINUTES, stored_time: str | None = "created_at") -> DataFrame:
    """(zone_id, tick, trigger_type, payout_ratio) of active zones whose trigger fires at a tick of [start, end]."""
    return zone_triggers_at_ticks(tick_grid(zones, start, end, step_minutes), weather, volumes, stored_time).filter(
        F.col("trigger_type") != "none"
    ).select("zone_id", "tick", "trigger_type", "payout_ratio")


def replay_claims(zones: DataFrame, weather: DataFrame, volumes: DataFrame, policies: DataFrame,
                  riders: DataFrame, stored: DataFrame, start: datetime, end: datetime,
                  step_minutes: int = rules.SWEEP_MINUTES) -> DataFrame:
    """Every claim the sweep would create at each tick of [start, end], in order, with no fraud model."""
    firing = firing_ticks(zones, weather, volumes, start, end, step_minutes)
    return claims_from_firing(firing, policies, riders, stored, start, end, step_minutes, zones=zones).drop(
        "duplicate_score", "velocity_score", "zone_mismatch_score")


def claims_from_firing(firing: DataFrame, policies: DataFrame, riders: DataFrame, stored: DataFrame,
                       start: datetime, end: datetime, step_minutes: int = rules.SWEEP_MINUTES,
                       zones: DataFrame | None = None, group_col: str | None = None, groups: Sequence[str] = (),
                       later_claims_count: bool = False) -> DataFrame:
    """Claims emitted by the sweep at the firing ticks in [start, end], suppression and scores included.

    With ``group_col`` in ``firing`` (one of the short list ``groups``) each
    group is a replay of its own over the same policies and stored claims.
    With ``later_claims_count`` a stored claim suppresses the hours before it
    as well as those after.
    """
    s, e = to_instant(start), to_instant(end)
    t0, step = int(s.timestamp() * 1_000_000), step_minutes * MINUTE_US
    ticks, gap = (int(e.timestamp() * 1_000_000) - t0) // step, -(-rules.SUPPRESS_HOURS * HOUR_US // step)
    number = lambda us: F.ceil((us - t0) / F.lit(step)).cast("int")  # the first tick from an instant on
    keys = [*([group_col] if group_col else []), "zone_id", "trigger_type", "payout_ratio"]
    numbered = firing.select(*keys, number(micros(F.col("tick"))).alias("n"))
    # For each zone at most three arrays per group, of an int per tick.
    arrays = small(next_firing(numbered, keys, ticks), per=zones, times=max(1, len(groups)) * 3 * (ticks // 16 + 1))
    pol = policies.filter(
        (F.col("status") == "active") & (F.col("created_at") <= F.lit(e)) & (F.col("end_date") >= F.lit(s.date()))
    ).select(F.col("id").alias("policy_id"), "user_id", "zone_id", "coverage_amount",
             F.greatest(F.lit(0), number(micros("created_at"))).alias("first"),
             F.least(F.lit(ticks), number(micros(midnight(F.date_add("end_date", 1)))) - 1).alias("last"))
    at, hours = micros("created_at"), F.expr(f"INTERVAL {rules.SUPPRESS_HOURS} HOURS")
    before = rules.SUPPRESS_HOURS * HOUR_US - 1 if later_claims_count else 0
    prior = stored.filter(
        F.col("trigger_type").isin(*rules.TRIGGER_TYPES)
        & (F.col("created_at") > F.lit(s) - hours) & (F.col("created_at") <= (F.lit(e) + hours if later_claims_count else F.lit(e)))
    ).groupBy("policy_id", "trigger_type").agg(F.collect_set(F.struct(
        number(at - before).alias("start"), number(at + rules.SUPPRESS_HOURS * HOUR_US).alias("stop"))).alias("held"))
    met = pol.join(arrays, "zone_id").join(prior, ["policy_id", "trigger_type"], "left")
    held = F.coalesce("held", F.array().cast("array<struct<start:int,stop:int>>"))
    emitted = met.withColumn("n", F.explode(claim_ticks(F.col("next"), F.col("first"), F.col("last"), gap, held))).select(
        *keys[:-1], "policy_id", "user_id", money(F.col("coverage_amount") * F.col("payout_ratio")).alias("claim_amount"),
        F.timestamp_micros(F.lit(t0) + F.col("n").cast("long") * step).alias("created_at"))
    scored = score_new_claims(emitted, stored, riders, F.lit(s), F.lit(e), group_col=group_col, groups=groups)
    score = F.least(F.lit(10), F.col("rule_score")).cast("decimal(4,2)")
    return scored.select(
        *keys[:-3], "policy_id", "created_at", "user_id", "zone_id", "trigger_type", "claim_amount",
        score.alias("fraud_score"), claim_status(score).alias("status"), "duplicate_score", "velocity_score",
        "zone_mismatch_score",
    )


def threshold_backtest(thresholds: Sequence[tuple], zones: DataFrame, weather: DataFrame, volumes: DataFrame,
                       policies: DataFrame, riders: DataFrame, stored: DataFrame, start: datetime, end: datetime,
                       step_minutes: int = rules.SWEEP_MINUTES) -> DataFrame:
    """Claims and amounts per zone and status, had the (rain, order drop) ``thresholds`` been in force over [start, end].

    Readings, policies and claims are read once for all pairs. Claims stored
    from ``start`` on came from the thresholds then in force and don't count.
    """
    pairs = F.array(*[F.struct(F.lit(f"{r}/{d}").alias("pair"), dec(r, 6, 2).alias("rain_threshold"), dec(d, 5, 2).alias("drop_threshold"))
                      for r, d in thresholds])
    at = zone_triggers_at_ticks(tick_grid(zones, start, end, step_minutes), weather, volumes).select(
        "zone_id", "tick", "rainfall_mm", "drop_percentage", F.inline(pairs))
    kind, ratio = classify_trigger(*map(F.col, ("rainfall_mm", "drop_percentage", "rain_threshold", "drop_threshold")))
    firing = at.withColumns({"trigger_type": kind, "payout_ratio": ratio}).filter("trigger_type != 'none'")
    claims = claims_from_firing(firing, policies, riders, stored.filter(F.col("created_at") < F.lit(to_instant(start))), start, end,
                                step_minutes, zones, "pair", [f"{r}/{d}" for r, d in thresholds])
    of = F.element_at(F.filter(pairs, lambda p: p["pair"] == F.col("pair")), 1)
    return claims.groupBy("pair", "zone_id", "status").agg(
        F.count("*").alias("claims"), F.sum("claim_amount").cast("decimal(20,2)").alias("amount")).select(
        of["rain_threshold"].alias("rain_threshold"), of["drop_threshold"].alias("drop_threshold"), "zone_id", "status", "claims", "amount")


def scenario_rows(zones: DataFrame, name: str, zone_ids: Sequence[int] | None = None, rainfall_mm: float = 85.0,
                  drop_percentage: float = 55.0, active_only: bool = True) -> DataFrame:
    """One what-if scenario: the chosen zones (all active ones by default) at the given rain and order drop."""
    z = zones.filter(F.col("is_active")) if active_only else zones
    if zone_ids is not None:
        z = z.filter(F.col("id").isin(*zone_ids))
    return z.select(F.lit(name).alias("scenario"), F.col("id").alias("zone_id"),
                    F.lit(float(rainfall_mm)).alias("rainfall_mm"), F.lit(float(drop_percentage)).alias("drop_percentage"))


def flood_stress_test(scenarios: DataFrame, zones: DataFrame, latest_weather: DataFrame, latest_volume: DataFrame,
                      policies: DataFrame, riders: DataFrame, stored: DataFrame, t: Column,
                      scenario_names: Sequence[str]) -> DataFrame:
    """What-if sweeps: ``scenarios`` (scenario, zone_id, rainfall_mm, drop_percentage) replace zone readings.

    Writes nothing. The zone x scenario trigger table is small and broadcast
    to the policy book; each scenario scores its claims on its own.
    """
    from parasol.operators.claims import owed_now

    sc = small(scenarios.select("scenario", "zone_id", F.col("rainfall_mm").alias("_r"), F.col("drop_percentage").alias("_d")))
    base = zones.select(F.col("id").alias("zone_id"), "is_active").join(
        latest_weather.select("zone_id", "rainfall_mm", F.col("reading_id").alias("weather_reading_id")), "zone_id", "left"
    ).join(latest_volume.select("zone_id", "drop_percentage"), "zone_id", "left")
    names = F.array(*[F.lit(n) for n in scenario_names])
    grid = base.withColumn("scenario", F.explode(names)).join(sc, ["scenario", "zone_id"], "left")
    hit = F.col("_r").isNotNull() | F.col("_d").isNotNull()
    grid = grid.select(
        "scenario", "zone_id", "is_active", "weather_reading_id",
        F.when(hit, F.col("_r").cast("decimal(6,2)")).otherwise(F.col("rainfall_mm")).alias("rainfall_mm"),
        F.when(hit, F.col("_d").cast("decimal(5,2)")).otherwise(F.col("drop_percentage")).alias("drop_percentage"),
    )
    kind, ratio = classify_trigger(F.col("rainfall_mm"), F.col("drop_percentage"))
    triggers = grid.withColumn("trigger_type", kind).withColumn("payout_ratio", ratio)
    owed = owed_now(triggers, policies, riders, t, group_cols=["scenario"], zones=scenarios)
    recent = stored.filter(
        (F.col("created_at") > t - F.expr(f"INTERVAL {rules.SUPPRESS_HOURS} HOURS")) & (F.col("created_at") <= t)
    ).select("policy_id", "trigger_type")
    cand = owed.join(recent, ["policy_id", "trigger_type"], "left_anti").select(
        "scenario", "policy_id", "user_id", "zone_id", "trigger_type", F.col("amount").alias("claim_amount"),
        t.alias("created_at"),
    )
    scored = score_new_claims(cand, stored, riders, t, t, group_col="scenario", groups=scenario_names)
    score = F.least(F.lit(10), F.col("rule_score")).cast("decimal(4,2)")
    return scored.withColumn("status", claim_status(score)).groupBy("scenario", "zone_id", "status").agg(
        F.count("*").alias("claims"), F.sum("claim_amount").cast("decimal(14,2)").alias("amount")
    )



def zone_trigger_hours(zones: DataFrame, weather: DataFrame, volumes: DataFrame, start: datetime, end: datetime,
                       step_minutes: int = rules.SWEEP_MINUTES) -> DataFrame:
    """Per active zone, UTC date and trigger type: how many sweep ticks fired and the hours they cover."""
    firing = firing_ticks(zones, weather, volumes, start, end, step_minutes)
    return firing.groupBy("zone_id", F.to_date("tick").alias("date"), "trigger_type").agg(
        F.count("*").alias("ticks")
    ).withColumn("hours", F.col("ticks") * F.lit(step_minutes / 60.0))


def full_weeks(first_us: int | None, last_us: int | None) -> list[datetime]:
    """The Mondays, 00:00 UTC, of the weeks that lie wholly between two instants."""
    if first_us is None:
        return []
    at = datetime.fromtimestamp(first_us / 1_000_000, tz=timezone.utc)
    monday = at.replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(days=at.weekday())
    monday += timedelta(days=7 * (monday < at))
    weeks = int((last_us / 1_000_000 - monday.timestamp()) // (7 * 86_400))
    return [monday + timedelta(days=7 * k) for k in range(weeks)]


def burn_analysis(zones: DataFrame, weather: DataFrame, volumes: DataFrame, policies: DataFrame, t: Column) -> DataFrame:
    """Per active zone and full week of weather: the book live at ``t``, its premiums, and the claims that the week would bring.

    All policies of a zone get the same claims in a week, so these are
    followed once per zone and week and multiplied by the zone's book.
    """
    amounts = {kind: F.sum(money(F.col("coverage_amount") * dec(rules.PAYOUT_RATIO[kind], 3, 2))) for kind in rules.TRIGGER_TYPES}
    book = live_policies(policies, t).groupBy("zone_id").agg(
        F.count("*").alias("policies"), F.sum("weekly_premium").alias("premium"), *[a.alias(k) for k, a in amounts.items()]).join(
        small(zones.filter("is_active").select(F.col("id").alias("zone_id"))), "zone_id")
    first, last = weather.agg(F.min(micros("recorded_at")), F.max(micros("recorded_at"))).first()
    weeks = full_weeks(first, last)
    cells = book.select("zone_id", F.explode(F.array(*map(F.lit, weeks)) if weeks else F.array().cast("array<timestamp>")).alias("week"))
    ticks = 7 * 24 * 60 // rules.SWEEP_MINUTES
    grid = cells.select("zone_id", "week", F.explode(F.sequence(F.lit(0), F.lit(ticks - 1))).alias("n")).withColumn(
        "tick", F.timestamp_micros(micros("week") + F.col("n").cast("long") * (rules.SWEEP_MINUTES * MINUTE_US)))
    fired = zone_triggers_at_ticks(grid.select("zone_id", "tick"), weather, volumes, stored_time=None).filter("trigger_type != 'none'")
    keys = ["zone_id", "week", "trigger_type"]
    following = next_firing(fired.join(grid, ["zone_id", "tick"]), keys, ticks - 1)
    none = F.array().cast("array<struct<start:int,stop:int>>")
    gap = rules.SUPPRESS_HOURS * 60 // rules.SWEEP_MINUTES
    made = following.select(*keys, F.size(claim_ticks(F.col("next"), F.lit(0), F.lit(ticks - 1), gap, none)).alias("n"))
    per_week = made.groupBy("zone_id", "week").pivot("trigger_type", rules.TRIGGER_TYPES).agg(F.sum("n")).select(
        "zone_id", "week", *[F.col(k).alias(f"n_{k}") for k in rules.TRIGGER_TYPES])
    out = cells.select("zone_id", "week").join(per_week, ["zone_id", "week"], "left").join(book, "zone_id")
    times = {k: F.coalesce(f"n_{k}", F.lit(0)) for k in rules.TRIGGER_TYPES}
    return out.select(
        "zone_id", F.to_date("week").alias("week_start"), "policies", F.col("premium").cast("decimal(20,2)").alias("premium"),
        (F.col("policies") * sum(times.values(), F.lit(0))).alias("claims"),
        sum((times[k].cast("decimal(10,0)") * F.col(k) for k in times), F.lit(0)).cast("decimal(20,2)").alias("loss"))
