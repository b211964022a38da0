"""Weekly and hourly pricing, policy admission and hourly cover life cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import MINUTE_US, dec, doc_number, micros, money
from parasol.functions.joins import small
from parasol.operators.claims import live_policies


def quote_requests(riders: DataFrame) -> DataFrame:
    """Reprice the book: one request per rider for its home zone at the default cover."""
    return riders.select(
        F.col("id").alias("user_id"), F.col("zone_id").alias("target_zone"),
        F.lit(None).cast("decimal(10,2)").alias("cover"),
    )


def premium_inputs(requests: DataFrame, riders: DataFrame, zones: DataFrame, latest_weather: DataFrame,
                   claims: DataFrame, t: Column) -> DataFrame:
    """Exact (decimal) pricing inputs per request.

    Target zone is the requested one, else the home zone; it must be a known
    zone. Cover defaults to 2000, rider risk to 5, rain to 0. ``past_claims``
    counts the rider's claims by t that are not held for fraud, over all time.
    """
    who = riders.select(F.col("id").alias("user_id"), F.col("zone_id").alias("_home"), "risk_score")
    req = requests.join(who, "user_id", "left").withColumn("zone_id", F.coalesce("target_zone", "_home"))
    z = small(zones.select(F.col("id").alias("zone_id"), "flood_risk_score", "zone_multiplier"))
    w = latest_weather.select("zone_id", "rainfall_mm", "rainfall_24h")
    past = claims.filter(
        (F.col("created_at") <= t) & F.col("status").isNotNull() & (F.col("status") != "fraud_hold")
    ).groupBy("user_id").agg(F.count("*").alias("past_claims"))
    out = req.join(z, "zone_id").join(small(w, per=zones), "zone_id", "left").join(past, "user_id", "left")
    return out.select(
        *_order(requests), "user_id", "zone_id", "flood_risk_score", "zone_multiplier",
        F.coalesce("cover", dec(rules.DEFAULT_COVER, 10, 2)).alias("coverage_amount"),
        F.coalesce("risk_score", dec(rules.DEFAULT_RIDER_RISK, 4, 2)).alias("rider_risk_score"),
        F.coalesce("rainfall_mm", dec("0", 6, 2)).alias("rainfall_mm"),
        F.coalesce("rainfall_24h", dec("0", 6, 2)).alias("rainfall_24h"),
        F.coalesce("past_claims", F.lit(0)).cast("int").alias("past_claims"),
    )


def _order(df: DataFrame) -> list[str]:
    """The place of a request in its batch, where the table has it."""
    return [c for c in ("seq",) if c in df.columns]


FEATURES = ["flood_risk_score", "zone_multiplier", "coverage_amount", "rider_risk_score", "rainfall_mm",
            "rainfall_24h", "past_claims"]


def premium_features(inputs: DataFrame) -> DataFrame:
    """The seven model features as doubles (past_claims stays an int)."""
    return inputs.select(
        "user_id", "zone_id", *[F.col(c).cast("double").alias(c) for c in FEATURES[:-1]], "past_claims"
    )


def formula_premium(inputs: DataFrame) -> DataFrame:
    """Fallback weekly premium: 3 % of cover + risk x multiplier - 10 % of base when claim-free; no floor."""
    base = dec(rules.BASE_RATE, 3, 2) * F.col("coverage_amount")
    risk = F.col("flood_risk_score") * F.col("zone_multiplier")
    disc = F.when(F.col("past_claims") == 0, base * dec("0.10", 3, 2)).otherwise(dec("0", 3, 2))
    return inputs.select(
        *_order(inputs), "user_id", "zone_id", "coverage_amount", "rainfall_mm",
        money(base, 8, 2).alias("base_premium"), money(risk, 8, 2).alias("risk_component"),
        money(disc, 8, 2).alias("discount"), money(base + risk - disc, 8, 2).alias("premium"),
    )


def actuarial_premium(inputs: DataFrame) -> DataFrame:
    """The noise-free rate card, clipped to 30-300 and rounded half up."""
    base = dec(rules.BASE_RATE, 3, 2) * F.col("coverage_amount")
    p = (
        base
        + dec("0.9", 2, 1) * F.col("flood_risk_score") * F.col("zone_multiplier")
        + F.when(F.col("rainfall_mm") > 30, dec("8", 2, 0)).otherwise(dec("0", 2, 0))
        + dec("0.4", 2, 1) * F.col("rider_risk_score")
        - F.when(F.col("past_claims") == 0, base * dec("0.2", 2, 1)).otherwise(dec("0", 2, 1))
    )
    clipped = F.least(F.greatest(p, dec(rules.PREMIUM_FLOOR, 5, 0)), dec(rules.PREMIUM_CAP, 5, 0))
    return inputs.select("user_id", "zone_id", money(clipped, 8, 2).alias("premium"))


def rain_factor(rain: Column) -> Column:
    return F.when(rain > 30, "HIGH").when(rain > 10, "MEDIUM").otherwise("LOW")


def weekly_quote(inputs: DataFrame, model_prices: DataFrame | None = None) -> DataFrame:
    """Formula breakdown; the model's price (joined by user) replaces the formula's when given."""
    f = formula_premium(inputs)
    if model_prices is not None:
        m = model_prices.select("user_id", F.col("premium").alias("_model"))
        f = f.join(m, "user_id", "left")
        price = F.coalesce("_model", "premium")
        ml = F.col("_model").isNotNull()
    else:
        price, ml = F.col("premium"), F.lit(False)
    return f.select(
        "user_id", "zone_id", "coverage_amount", price.cast("decimal(8,2)").alias("premium"), "base_premium",
        "risk_component", "discount", ml.alias("ml_powered"), rain_factor(F.col("rainfall_mm")).alias("rain_factor"),
    )


def model_breakdown(inputs: DataFrame, predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Model price floored at 30 with the model's own breakdown (20 % claim-free discount, 0.9 risk factor)."""
    base = dec(rules.BASE_RATE, 3, 2) * F.col("coverage_amount")
    risk = F.col("flood_risk_score") * F.col("zone_multiplier") * dec("0.9", 2, 1)
    disc = F.when(F.col("past_claims") == 0, base * dec("0.2", 2, 1)).otherwise(dec("0", 2, 1))
    price = F.round(F.greatest(F.col(prediction), F.lit(float(rules.PREMIUM_FLOOR))), 2)
    return inputs.join(predictions.select("user_id", prediction), "user_id").select(
        "user_id", "zone_id", price.cast("decimal(8,2)").alias("premium"),
        money(base, 8, 2).alias("base_premium"), money(risk, 8, 2).alias("risk_component"),
        money(disc, 8, 2).alias("discount"),
    )


def hourly_quotes(riders: DataFrame, zones: DataFrame, latest_weather: DataFrame) -> DataFrame:
    """Three on-demand packages per rider, priced per zone and broadcast to the riders."""
    z = zones.select(F.col("id").alias("zone_id"), "zone_multiplier").join(
        latest_weather.select("zone_id", "rainfall_mm"), "zone_id", "left"
    )
    rain = F.coalesce(F.col("rainfall_mm"), dec("0", 6, 2))
    z = z.withColumn("storm_risk", F.when(rain > 30, "HIGH").when(rain > 15, "MEDIUM").otherwise("LOW"))
    z = z.withColumn(
        "surcharge", F.when(rain > 30, dec("1.5", 3, 2)).when(rain > 15, dec("1.2", 3, 2)).otherwise(dec("1.0", 3, 2))
    )
    packs = F.array(*[F.struct(F.lit(h).alias("hours"), dec(f, 2, 1).alias("factor")) for h, f in rules.HOURLY_PACKAGES])
    z = z.withColumn("_p", F.explode(packs))
    hours = F.col("_p.hours")
    premium = dec(rules.HOURLY_BASE, 2, 0) * F.col("zone_multiplier") * F.col("surcharge") * hours * F.col("_p.factor")
    priced = z.select(
        "zone_id", hours.alias("hours"), money(premium, 8, 2).alias("premium"),
        (hours * rules.HOURLY_COVER_PER_HOUR).cast("decimal(10,2)").alias("coverage"), "storm_risk", "surcharge",
    )
    r = riders.select(F.col("id").alias("user_id"), "zone_id").filter(F.col("zone_id").isNotNull())
    return r.join(small(priced, per=zones, times=len(rules.HOURLY_PACKAGES)), "zone_id").select(
        "user_id", "zone_id", "hours", "premium", "coverage", "storm_risk", "surcharge"
    )


def _first_request(req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first valid request per rider, later valid requests marked duplicate_request).

    The first request is found with a partial aggregate, so a rider with a
    very large batch is never gathered into one task.
    """
    valid = req.filter(F.col("reason").isNull())
    first = valid.groupBy("user_id").agg(F.min("seq").alias("_first"))
    tagged = valid.join(first, "user_id")
    ok = tagged.filter(F.col("seq") == F.col("_first")).drop("_first")
    dup = tagged.filter(F.col("seq") != F.col("_first")).drop("_first").withColumn("reason", F.lit("duplicate_request"))
    return ok, dup


def live_covers(covers: DataFrame, t: Column) -> DataFrame:
    return covers.filter(
        (F.col("status") == "active") & (F.col("created_at") <= t) & (F.col("activated_at") <= t) & (F.col("expires_at") > t)
    )


def active_hourly_cover(covers: DataFrame, t: Column) -> DataFrame:
    return live_covers(covers, t).select(
        F.col("id").alias("cover_id"), "user_id", "zone_id", "duration_hours", "expires_at",
        F.floor((micros(F.col("expires_at")) - micros(t)) / MINUTE_US).cast("long").alias("minutes_left"),
    )


def expire_covers(covers: DataFrame, t: Column) -> DataFrame:
    return covers.withColumn(
        "status", F.when((F.col("status") == "active") & (F.col("expires_at") < t), "expired").otherwise(F.col("status"))
    )


def advance_hourly_cover(covers: DataFrame, cancels: DataFrame, t: Column) -> tuple[DataFrame, DataFrame]:
    """(new statuses, refused cancels). Owner cancels apply to active rows; then active rows past expiry expire."""
    cur = covers.filter(F.col("created_at") <= t)
    c = cancels.select(F.col("cover_id").alias("id"), F.col("user_id").alias("_by")).dropDuplicates()
    joined = c.join(cur.select("id", "user_id", "status"), "id", "left")
    ok = (F.col("_by") == F.col("user_id")) & (F.col("status") == "active")
    reason = (
        F.when(F.col("user_id").isNull(), "unknown_cover")
        .when(F.col("_by") != F.col("user_id"), "not_owner")
        .when(F.col("status") != "active", "not_active")
    )
    applied = joined.filter(ok).select("id").distinct().withColumn("_cancel", F.lit(True))
    refused = joined.filter(~F.coalesce(ok, F.lit(False))).select(
        F.col("id").alias("cover_id"), F.col("_by").alias("user_id"), reason.alias("reason")
    )
    out = cur.join(applied, "id", "left")
    after = F.when(F.col("_cancel"), "cancelled").otherwise(F.col("status"))
    after = F.when((after == "active") & (F.col("expires_at") < t), "expired").otherwise(after)
    res = out.select(
        F.col("id").alias("cover_id"), "user_id", F.col("status").alias("old_status"), after.alias("status"),
    ).withColumn("changed", ~F.col("old_status").eqNullSafe(F.col("status")))
    return res, refused


def hourly_cover_history(covers: DataFrame, zones: DataFrame, t: Column, k: int = 20) -> DataFrame:
    cur = expire_covers(covers.filter(F.col("created_at") <= t), t)
    w = Window.partitionBy("user_id").orderBy(F.col("activated_at").desc(), F.col("id").desc())
    z = small(zones.select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name")))
    top = cur.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return top.join(z, "zone_id", "left").select(
        F.col("id").alias("cover_id"), "user_id", "position", "zone_name", "duration_hours", "activated_at",
        "expires_at", "status",
    )


def activate_hourly_cover(requests: DataFrame, covers: DataFrame, quotes: DataFrame, zones: DataFrame,
                          riders: DataFrame, t: Column) -> DataFrame:
    """Admit on-demand cover requests (user_id, hours, request order ``seq``).

    Refused: bad_duration (not 1, 3 or 6 hours), no_zone (no known home zone),
    live_cover (a cover live at t). Within a batch the first valid request of
    a rider wins; later ones are refused as duplicate_request.
    """
    home = riders.select(F.col("id").alias("user_id"), F.col("zone_id").alias("_home")).join(
        small(zones.select(F.col("id").alias("_home"), F.lit(True).alias("_known"))), "_home", "left"
    )
    live = live_covers(covers, t).select("user_id").distinct().withColumn("_live", F.lit(True))
    req = requests.join(home, "user_id", "left").join(live, "user_id", "left")
    valid = [h for h, _ in rules.HOURLY_PACKAGES]
    reason = (
        F.when(~F.col("hours").isin(*valid) | F.col("hours").isNull(), "bad_duration")
        .when(F.col("_home").isNull() | F.col("_known").isNull(), "no_zone")
        .when(F.col("_live"), "live_cover")
    )
    req = req.withColumn("reason", reason)
    ok, dup = _first_request(req)
    q = quotes.select("user_id", "hours", "premium", "coverage")
    admitted = ok.join(q, ["user_id", "hours"], "left").select(
        "user_id", F.lit("admitted").alias("decision"), F.lit(None).cast("string").alias("reason"),
        F.col("_home").alias("zone_id"), F.col("hours").alias("duration_hours"),
        F.col("premium").alias("premium_paid"), F.col("coverage").alias("coverage_amount"),
        t.alias("activated_at"), (t + F.make_dt_interval(hours=F.col("hours"))).alias("expires_at"),
    )
    refused = req.filter(F.col("reason").isNotNull()).unionByName(dup).select(
        "user_id", F.lit("refused").alias("decision"), "reason",
        F.lit(None).cast("bigint").alias("zone_id"), F.lit(None).cast("int").alias("duration_hours"),
        F.lit(None).cast("decimal(8,2)").alias("premium_paid"), F.lit(None).cast("decimal(10,2)").alias("coverage_amount"),
        F.lit(None).cast("timestamp").alias("activated_at"), F.lit(None).cast("timestamp").alias("expires_at"),
    )
    return admitted.unionByName(refused)


def settle_hourly_cover(covers: DataFrame, weather: DataFrame, t: Column) -> DataFrame:
    """First reading of >= 60 mm in each cover's zone inside [activated_at, expires_at).

    Covers are expanded into the clock hours they span and equi-joined with
    heavy readings on (zone, hour), so no zone-wide fan-out happens and a busy
    zone spreads over its hours.
    """
    cv = covers.filter((F.col("created_at") <= t) & (F.col("status") != "cancelled") & (F.col("expires_at") > F.col("activated_at")))
    cv = cv.withColumn(
        "_h", F.explode(F.sequence(F.date_trunc("hour", "activated_at"),
                                   F.date_trunc("hour", F.col("expires_at") - F.expr("INTERVAL 1 MICROSECOND")),
                                   F.expr("INTERVAL 1 HOUR")))
    )
    heavy = weather.filter(
        (F.col("rainfall_mm") >= rules.RAIN_TRIGGER_MM) & (F.col("recorded_at") <= t) & (F.col("created_at") <= t)
    ).select(F.col("zone_id"), F.col("id").alias("reading_id"), "recorded_at",
             F.date_trunc("hour", "recorded_at").alias("_h"))
    hit = cv.join(heavy, ["zone_id", "_h"]).filter(
        (F.col("recorded_at") >= F.col("activated_at")) & (F.col("recorded_at") < F.col("expires_at"))
    )
    first = hit.groupBy(F.col("id").alias("cover_id"), "user_id", "zone_id", "coverage_amount").agg(
        F.min(F.struct("recorded_at", "reading_id")).alias("_r")
    )
    return first.select(
        "cover_id", "user_id", "zone_id", F.col("_r.reading_id").alias("reading_id"),
        F.col("_r.recorded_at").alias("triggered_at"), F.col("coverage_amount").alias("payout_amount"),
    )


def admit_policies(requests: DataFrame, inputs: DataFrame, policies: DataFrame, t: Column) -> DataFrame:
    """Admit weekly policy requests (user_id, seq, has_zone).

    Refused: no_zone, live_policy (a policy live at t), duplicate_request for
    a rider's later requests in the batch. Admitted rows are priced by the
    fallback formula and run from date(t) for 7 days.
    """
    live = live_policies(policies, t).select("user_id").distinct().withColumn("_live", F.lit(True))
    price = formula_premium(inputs).select("user_id", "seq", F.col("zone_id").alias("_zone"), "coverage_amount", "premium")
    req = requests.join(price, ["user_id", "seq"], "left").join(live, "user_id", "left")
    reason = F.when(F.col("_zone").isNull(), "no_zone").when(F.col("_live"), "live_policy")
    req = req.withColumn("reason", reason)
    ok, dup = _first_request(req)
    start = F.to_date(t)
    admitted = ok.select(
        "user_id", F.lit("admitted").alias("decision"), F.lit(None).cast("string").alias("reason"),
        F.col("_zone").alias("zone_id"), "coverage_amount", F.col("premium").alias("weekly_premium"),
        start.alias("start_date"), F.date_add(start, 7).alias("end_date"),
    )
    refused = req.filter(F.col("reason").isNotNull()).unionByName(dup).select(
        "user_id", F.lit("refused").alias("decision"), "reason", F.lit(None).cast("bigint").alias("zone_id"),
        F.lit(None).cast("decimal(10,2)").alias("coverage_amount"), F.lit(None).cast("decimal(8,2)").alias("weekly_premium"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
    )
    return admitted.unionByName(refused)


def renew_policies(policies: DataFrame, riders: DataFrame, zones: DataFrame, latest_weather: DataFrame,
                   claims: DataFrame, t: Column) -> DataFrame:
    """Decide on a new week for each rider whose auto-renewing policy ended the day before ``t``.

    Of several such policies the one created last counts. Refused with
    unknown_zone if its zone is not known, else with live_policy if the rider
    has cover that is live at t. Otherwise the new week has the old policy's
    zone and cover and today's formula price.
    """
    day = F.to_date(t)
    ended = policies.filter(F.col("auto_renew") & (F.col("status") == "active") & (F.col("created_at") <= t)
                            & (F.col("end_date") == F.date_sub(day, 1)))
    due = ended.groupBy("user_id").agg(F.max(F.struct("created_at", "id", "zone_id", "coverage_amount")).alias("_p")).join(
        riders.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        "user_id", F.col("_p.id").alias("old_policy_id"), F.col("_p.zone_id").alias("target_zone"),
        F.col("_p.coverage_amount").alias("cover"))
    priced = formula_premium(premium_inputs(due, riders, zones, latest_weather, claims, t)).select(
        "user_id", "zone_id", "coverage_amount", F.col("premium").alias("weekly_premium"))
    live = live_policies(policies, t).select("user_id").distinct().withColumn("_live", F.lit(True))
    out = due.join(priced, "user_id", "left").join(live, "user_id", "left").withColumn(
        "reason", F.when(F.col("zone_id").isNull(), "unknown_zone").when(F.col("_live"), "live_policy"))
    ok = F.col("reason").isNull()
    return out.select(
        "user_id", "old_policy_id", F.when(ok, "renewed").otherwise("refused").alias("decision"), "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in ("zone_id", "coverage_amount", "weekly_premium")],
        F.when(ok, day).alias("start_date"), F.when(ok, F.date_add(day, 7)).alias("end_date"))


def new_policy_rows(sold: DataFrame, t: Column) -> DataFrame:
    """Policy rows for new weeks sold at ``t``; numbers hash rider and start date."""
    number = doc_number("POL", t, F.col("user_id"), F.col("start_date"))
    return sold.select(
        F.abs(F.xxhash64(number)).alias("id"), "user_id", "zone_id", number.alias("policy_number"),
        F.lit("active").alias("status"), "coverage_amount", "weekly_premium", "start_date", "end_date",
        F.lit(True).alias("auto_renew"), F.col("weekly_premium").cast("decimal(10,2)").alias("total_paid"),
        F.lit(0).alias("claims_count"), t.alias("created_at"), t.alias("updated_at"),
    )


def premium_charge_rows(policies: DataFrame) -> DataFrame:
    """The paid premium ledger row of each sold policy; it follows from the policy alone."""
    return policies.select(
        F.abs(F.xxhash64(F.concat(F.col("policy_number"), F.lit("|charge")))).alias("id"),
        F.col("id").alias("policy_id"), "user_id", F.col("start_date").alias("week_start"),
        F.col("end_date").alias("week_end"),
        money(F.col("weekly_premium") * dec("0.6", 2, 1), 8, 2).alias("base_rate"),
        dec("5.00", 4, 2).alias("flood_risk_score"), dec("1.500", 4, 3).alias("zone_multiplier"),
        dec("0", 8, 2).alias("safety_discount"), F.col("weekly_premium").alias("final_premium"),
        F.lit("paid").alias("payment_status"), F.lit(None).cast("string").alias("payment_id"),
        F.col("created_at").alias("paid_at"), "created_at",
    )
