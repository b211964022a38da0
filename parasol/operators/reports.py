"""Rider, claim, payout, policy and portfolio reports.

Every figure is aggregated on its own table before any join, so a sum is never
multiplied by the rows of a sibling table, and wide joins only ever see one
row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import DAY_US, dec, micros, money
from parasol.functions.joins import small


RECENT_TYPE = "array<struct<claim_number:string,status:string,claim_amount:decimal(10,2),payout_status:string>>"


def created_by(df: DataFrame, t: Column) -> DataFrame:
    return df.filter(F.col("created_at") <= t)


def zone_names(zones: DataFrame) -> DataFrame:
    return small(zones.select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name")))


def role_of(phone: Column, admin_phone: str = rules.ADMIN_PHONE) -> Column:
    return F.when(phone == admin_phone, "admin").otherwise("rider")


def rider_profiles(riders: DataFrame, zones: DataFrame) -> DataFrame:
    z = small(zones.select(
        F.col("id").alias("zone_id"), F.col("name").alias("zone_name"), "flood_risk_score", "zone_multiplier"
    ))
    return riders.join(z, "zone_id", "left").select(
        F.col("id").alias("user_id"), "full_name", "phone", "email", "platform", "is_active", "zone_id",
        "zone_name", "flood_risk_score", "zone_multiplier", role_of(F.col("phone")).alias("role"),
    )


def claim_counts(claims: DataFrame) -> DataFrame:
    """Per rider: all claims, paid, approved, pending, claims filed and the paid amount."""
    st = F.col("status")
    agg = claims.groupBy("user_id").agg(
        F.count("*").alias("total_claims"),
        F.count_if(st == "paid").alias("paid_count"),
        F.count_if(st == "approved").alias("approved_count"),
        F.count_if(st == "pending").alias("pending_count"),
        F.sum(F.when(st == "paid", F.col("claim_amount"))).alias("total_received"),
    )
    return agg.withColumn("claims_filed", F.col("paid_count") + F.col("approved_count") + F.col("pending_count"))


def rider_claim_summary(riders: DataFrame, claims: DataFrame) -> DataFrame:
    counts = claim_counts(claims)
    out = riders.select(F.col("id").alias("user_id")).join(counts, "user_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["total_claims", "paid_count", "approved_count", "pending_count", "claims_filed"]],
        F.coalesce(F.col("total_received"), dec("0", 20, 2)).alias("total_received"),
    )


def claim_lines(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Each claim joined to each of its payouts, or once with NULL payout columns."""
    p = payouts.select(
        "claim_id", F.col("id").alias("payout_id"), "payout_number", F.col("status").alias("payout_status"),
        F.col("completed_at").alias("payout_completed_at"),
    )
    return claims.join(p, "claim_id", "left")


def _claims_keyed(claims: DataFrame) -> DataFrame:
    return claims.withColumnRenamed("id", "claim_id")


def rider_recent_claims(claims: DataFrame, zones: DataFrame, payouts: DataFrame, k: int = 5) -> DataFrame:
    """Each rider's k newest claim lines; the k newest claims are picked before the payout join."""
    c = _claims_keyed(claims).join(zone_names(zones), "zone_id")
    newest = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("claim_id").desc())
    c = c.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= k).drop("_r")
    lines = claim_lines(c, payouts)
    order = Window.partitionBy("user_id").orderBy(
        F.col("created_at").desc(), F.col("claim_id").desc(), F.col("payout_id").desc_nulls_last()
    )
    return (
        lines.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= k)
        .select("user_id", "position", "claim_id", "claim_number", "created_at", "status", "claim_amount",
                "zone_name", "payout_number", "payout_status")
    )


def claim_history(claims: DataFrame, zones: DataFrame, policies: DataFrame, payouts: DataFrame) -> DataFrame:
    pol = policies.select(F.col("id").alias("policy_id"), "policy_number", "coverage_amount")
    c = _claims_keyed(claims).join(zone_names(zones), "zone_id").join(pol, "policy_id")
    return claim_lines(c, payouts).select(
        "claim_id", "payout_id", "user_id", "claim_number", "created_at", "status", "claim_amount", "zone_name",
        "policy_number", "coverage_amount", "payout_status", "payout_number", "payout_completed_at",
    )


def search_claims(claims: DataFrame, riders: DataFrame, zones: DataFrame, policies: DataFrame, payouts: DataFrame,
                  status: str | None = None, zone_id: int | None = None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of matching claim lines, newest first; ``total`` counts matching claims before any join."""
    m = _claims_keyed(claims)
    if status is not None:
        m = m.filter(F.col("status") == status)
    if zone_id is not None:
        m = m.filter(F.col("zone_id") == zone_id)
    total = m.agg(F.count("*")).scalar()
    who = riders.select(F.col("id").alias("user_id"), "full_name")
    pol = policies.select(F.col("id").alias("policy_id"), "policy_number")
    lines = claim_lines(m.join(who, "user_id").join(zone_names(zones), "zone_id").join(pol, "policy_id"), payouts)
    keys = [F.col("created_at").desc(), F.col("claim_id").desc(), F.col("payout_id").desc_nulls_last()]
    top = lines.orderBy(*keys).limit(page * limit)
    # Positions are numbered on the page x limit rows kept by the top-k, never on the full result.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return ranked.filter(F.col("position") > (page - 1) * limit).select(
        "claim_id", "payout_id", "position", "claim_number", "created_at", "full_name", "zone_name",
        "policy_number", "payout_status", total.alias("total"),
    )


def latest_claims(claims: DataFrame, riders: DataFrame, zones: DataFrame, payouts: DataFrame, k: int = 10,
                  zone_id: int | None = None, since: Column | None = None) -> DataFrame:
    """The k newest claim lines: top-k claims first (each has at least one line), then their payouts.

    ``zone_id`` and ``since`` narrow the list to one zone and to claims created
    after an instant (the flood simulation's "last two minutes" view).
    """
    who = riders.select(F.col("id").alias("user_id"), "full_name", "phone", "platform")
    if zone_id is not None:
        claims = claims.filter(F.col("zone_id") == zone_id)
    if since is not None:
        claims = claims.filter(F.col("created_at") > since)
    c = _claims_keyed(claims).join(who, "user_id").join(zone_names(zones), "zone_id")
    top = c.orderBy(F.col("created_at").desc(), F.col("claim_id").desc()).limit(k)
    keys = [F.col("created_at").desc(), F.col("claim_id").desc(), F.col("payout_id").desc_nulls_last()]
    lines = claim_lines(top, payouts).orderBy(*keys).limit(k)
    # The window runs over the k rows left after the limit.
    return lines.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        "position", "claim_id", "claim_number", "created_at", "full_name", "phone", "platform", "zone_name",
        "payout_number",
    )


def payout_history(payouts: DataFrame, claims: DataFrame, zones: DataFrame) -> DataFrame:
    c = claims.select(F.col("id").alias("claim_id"), "claim_number", "trigger_type", "zone_id").join(
        zone_names(zones), "zone_id"
    )
    p = payouts.select(F.col("id").alias("payout_id"), "claim_id", "user_id", "payout_number", "amount", "status",
                       "initiated_at").join(c, "claim_id")
    completed = p.filter(F.col("status") == "completed").groupBy("user_id").agg(
        F.sum("amount").alias("rider_completed_total")
    )
    out = p.join(completed, "user_id", "left")
    return out.select(
        "payout_id", "user_id", "payout_number", "amount", "status", "initiated_at", "claim_number", "trigger_type",
        "zone_name", F.coalesce(F.col("rider_completed_total"), dec("0", 20, 2)).alias("rider_completed_total"),
    )


def policy_history(policies: DataFrame, zones: DataFrame, claims: DataFrame) -> DataFrame:
    counts = claims.groupBy("policy_id").agg(F.count("*").alias("claims_count"))
    p = policies.drop("claims_count").withColumnRenamed("id", "policy_id").join(zone_names(zones), "zone_id", "left")
    out = p.join(counts, "policy_id", "left")
    return out.select(
        "policy_id", "user_id", "policy_number", "status", "zone_name", "coverage_amount", "start_date", "end_date",
        "created_at", F.coalesce(F.col("claims_count"), F.lit(0).cast("long")).alias("claims_count"),
    )


def admin_overview(riders: DataFrame, policies: DataFrame, charges: DataFrame, claims: DataFrame,
                   payouts: DataFrame, t: Column, admin_phone: str = rules.ADMIN_PHONE, compat: bool = False
                   ) -> DataFrame:
    """Headline figures over non-admin riders and their rows, in one pass.

    The child tables are unioned into one narrow frame tagged by kind, semi
    joined once to the non-admin riders, and reduced by one global aggregate.
    ``compat=True`` reproduces the figures of a report that joins the four
    child tables on the rider before summing: each rider's sums are
    multiplied by the row counts of the sibling tables, computed per rider
    without doing the join.
    """
    if compat:
        return _admin_overview_fanout(riders, policies, charges, claims, payouts, t, admin_phone)
    people = riders.filter(F.col("phone") != admin_phone)
    null_d = F.lit(None).cast("decimal(10,2)")
    null_s = F.lit(None).cast("string")
    parts = [
        people.select(F.col("id").alias("user_id"), F.lit("rider").alias("kind"), null_s.alias("status"),
                      null_d.alias("amount"), F.lit(None).cast("decimal(4,2)").alias("score"), "created_at"),
        policies.select("user_id", F.lit("policy").alias("kind"), "status", null_d.alias("amount"),
                        F.lit(None).cast("decimal(4,2)").alias("score"), "created_at"),
        charges.select("user_id", F.lit("charge").alias("kind"), null_s.alias("status"),
                       F.col("final_premium").cast("decimal(10,2)").alias("amount"),
                       F.lit(None).cast("decimal(4,2)").alias("score"), "created_at"),
        claims.select("user_id", F.lit("claim").alias("kind"), "status", null_d.alias("amount"),
                      F.col("fraud_score").alias("score"), "created_at"),
        payouts.select("user_id", F.lit("payout").alias("kind"), "status", F.col("amount"),
                       F.lit(None).cast("decimal(4,2)").alias("score"), "created_at"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.join(people.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    kind, st = F.col("kind"), F.col("status")
    week = t - F.expr(f"INTERVAL {rules.VELOCITY_DAYS} DAYS")
    zero = dec("0", 20, 2)
    agg = rows.agg(
        F.count_if(kind == "rider").alias("total_riders"),
        F.count_if((kind == "policy") & (st == "active")).alias("active_policies"),
        F.count_if((kind == "rider") & (F.col("created_at") > week)).alias("new_this_week"),
        F.coalesce(F.sum(F.when(kind == "charge", F.col("amount"))), zero).alias("total_premiums"),
        F.count_if(kind == "claim").alias("total_claims"),
        F.count_if((kind == "claim") & (st == "paid")).alias("paid_claims"),
        F.count_if((kind == "claim") & (st == "fraud_hold")).alias("fraud_blocked"),
        F.coalesce(F.sum(F.when((kind == "payout") & (st == "completed"), F.col("amount"))), zero).alias("total_payouts"),
        F.coalesce(F.sum(F.when(kind == "claim", F.col("score"))).cast("double")
                   / F.count(F.when(kind == "claim", F.col("score"))), F.lit(0.0)).alias("avg_fraud_score"),
    )
    denom = F.when(F.col("total_premiums") == 0, dec("1", 20, 2)).otherwise(F.col("total_premiums"))
    ratio = money(F.lit(100) * F.col("total_payouts") / denom, 12, 2)
    return agg.withColumn("loss_ratio", ratio).select(
        "total_riders", "active_policies", "new_this_week", F.col("total_premiums").cast("decimal(20,2)"),
        "total_claims", "paid_claims", "fraud_blocked", F.col("total_payouts").cast("decimal(20,2)"),
        "avg_fraud_score", "loss_ratio",
    )


def zone_breakdown(zones: DataFrame, riders: DataFrame, policies: DataFrame, claims: DataFrame,
                   latest_weather: DataFrame, compat: bool = False) -> DataFrame:
    """Per-zone figures, each on its own table.

    ``compat=True`` multiplies the paid amount by max(1, riders) x max(1,
    policies) of the zone, as a report joining the three tables first would.
    """
    r = riders.groupBy("zone_id").agg(F.count("*").alias("riders"))
    p = policies.groupBy("zone_id").agg(F.count_if(F.col("status") == "active").alias("active_policies"),
                                        F.count("*").alias("_all_policies"))
    c = claims.groupBy("zone_id").agg(
        F.count("*").alias("claims"),
        F.sum(F.when(F.col("status") == "paid", F.col("claim_amount"))).alias("total_payouts"),
    )
    w = latest_weather.select("zone_id", "rainfall_mm", "flood_alert")
    z = zones.select(F.col("id").alias("zone_id"), "name", "flood_risk_score")
    out = z.join(r, "zone_id", "left").join(p, "zone_id", "left").join(c, "zone_id", "left").join(w, "zone_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "zone_id", "name", "flood_risk_score",
        F.coalesce("riders", zero).alias("riders"),
        F.coalesce("active_policies", zero).alias("active_policies"),
        F.coalesce("claims", zero).alias("claims"),
        (F.coalesce("total_payouts", dec("0", 20, 2)) * (
            F.greatest(F.coalesce("riders", zero), F.lit(1)) * F.greatest(F.coalesce("_all_policies", zero), F.lit(1))
            if compat else F.lit(1))).cast("decimal(20,2)").alias("total_payouts"),
        F.coalesce("rainfall_mm", dec("0", 6, 2)).alias("latest_rainfall"),
        F.coalesce("flood_alert", F.lit(False)).alias("flood_alert"),
    )


def zone_directory(zones: DataFrame, riders: DataFrame, policies: DataFrame, latest_weather: DataFrame) -> DataFrame:
    r = riders.filter(F.col("is_active")).groupBy("zone_id").agg(F.count("*").alias("active_riders"))
    p = policies.filter(F.col("status") == "active").groupBy("zone_id").agg(F.count("*").alias("active_policies"))
    w = latest_weather.select("zone_id", "rainfall_mm", "flood_alert")
    z = zones.filter(F.col("is_active")).select(
        F.col("id").alias("zone_id"), "name", "city", "flood_risk_score", "zone_multiplier"
    )
    out = z.join(r, "zone_id", "left").join(p, "zone_id", "left").join(w, "zone_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "zone_id", "name", "city", "flood_risk_score", "zone_multiplier",
        F.coalesce("active_riders", zero).alias("active_riders"),
        F.coalesce("active_policies", zero).alias("active_policies"),
        F.coalesce("rainfall_mm", dec("0", 6, 2)).alias("latest_rainfall"),
        F.coalesce("flood_alert", F.lit(False)).alias("flood_alert"),
    )


def current_policy(policies: DataFrame, t: Column) -> DataFrame:
    """Each rider's newest live policy, days left to the end date and an urgency colour."""
    from parasol.operators.asof import latest_per_key
    from parasol.operators.claims import live_policies

    live = live_policies(policies, t)
    best = latest_per_key(live, ["user_id"], ["created_at", "id"],
                          ["policy_number", "zone_id", "coverage_amount", "end_date"])
    end_ts = F.to_timestamp(F.col("end_date"))
    diff = micros(end_ts) - micros(t)
    days = F.when(diff >= 0, F.floor(diff / DAY_US)).otherwise(-F.floor(-diff / DAY_US)).cast("int")
    out = best.withColumn("days_left", days)
    urgency = F.when(F.col("days_left") <= 1, "red").when(F.col("days_left") <= 3, "yellow").otherwise("green")
    return out.select(
        "user_id", F.col("id").alias("policy_id"), "policy_number", "zone_id", "coverage_amount", "end_date",
        "days_left", urgency.alias("urgency"),
    )


def rider_dashboard(riders: DataFrame, zones: DataFrame, policies: DataFrame, claims: DataFrame,
                    payouts: DataFrame, charges: DataFrame, latest_weather: DataFrame, t: Column) -> DataFrame:
    """One row per rider; every child is reduced to one row per rider before it is joined."""
    prof = riders.select(F.col("id").alias("user_id"), "zone_id", "phone").join(zone_names(zones), "zone_id", "left")
    cur = current_policy(policies, t).select(
        "user_id",
        F.struct("policy_id", "policy_number", "end_date", "days_left", "urgency").alias("policy"),
    )
    counts = claim_counts(claims).select("user_id", "paid_count", "approved_count", "pending_count", "total_received")
    recent = rider_recent_claims(claims, zones, payouts).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "claim_number", "status", "claim_amount", "payout_status")))
        .alias("_rc")
    )
    weather = latest_weather.select(
        "zone_id", F.struct("recorded_at", "rainfall_mm", "flood_alert").alias("weather")
    )
    prem = charges.groupBy("user_id").agg(F.sum("final_premium").alias("total_premiums"))
    out = (
        prof.join(small(weather, per=zones), "zone_id", "left")
        .join(cur, "user_id", "left").join(counts, "user_id", "left").join(recent, "user_id", "left")
        .join(prem, "user_id", "left")
    )
    zero = F.lit(0).cast("long")
    rc = F.transform(
        F.col("_rc"),
        lambda x: F.struct(x["claim_number"].alias("claim_number"), x["status"].alias("status"),
                           x["claim_amount"].alias("claim_amount"), x["payout_status"].alias("payout_status")),
    )
    return out.select(
        "user_id", "zone_name", role_of(F.col("phone")).alias("role"), "policy",
        F.coalesce("paid_count", zero).alias("paid_count"),
        F.coalesce("approved_count", zero).alias("approved_count"),
        F.coalesce("pending_count", zero).alias("pending_count"),
        F.coalesce("total_received", dec("0", 20, 2)).alias("total_received"),
        F.coalesce(rc, F.array().cast(RECENT_TYPE)).alias("recent_claims"),
        "weather",
        F.coalesce("total_premiums", dec("0", 20, 2)).cast("decimal(20,2)").alias("total_premiums"),
    )


def daily_metrics(riders: DataFrame, policies: DataFrame, charges: DataFrame, claims: DataFrame,
                  payouts: DataFrame, weather: DataFrame, start, end, admin_phone: str = rules.ADMIN_PHONE
                  ) -> DataFrame:
    """One row of portfolio figures per UTC date in [start, end].

    Daily figures are grouped by date on each table and left-joined to a date
    spine. Running figures (riders to date, policies in force) come from
    per-date deltas and a running sum over the spine, so no policy is ever
    expanded into its days.
    """
    from parasol.functions.expressions import date_lit

    s, e = date_lit(start), date_lit(end)
    spark = riders.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(s, e)).alias("date"))
    people = riders.filter(F.col("phone") != admin_phone)
    born = F.greatest(F.to_date("created_at"), s)
    rider_delta = people.filter(F.to_date("created_at") <= e).groupBy(born.alias("date")).agg(
        F.count("*").alias("_rd")
    )
    new = people.groupBy(F.to_date("created_at").alias("date")).agg(F.count("*").alias("new_registrations"))
    act = policies.filter(F.col("status") == "active").select(
        F.greatest("start_date", s).alias("_s"), F.least("end_date", e).alias("_e")
    ).filter(F.col("_s") <= F.col("_e"))
    pol_delta = act.select(F.col("_s").alias("date"), F.lit(1).alias("_d")).unionByName(
        act.select(F.date_add("_e", 1).alias("date"), F.lit(-1).alias("_d"))
    ).groupBy("date").agg(F.sum("_d").alias("_pd"))
    prem = charges.filter((F.col("payment_status") == "paid") & F.col("paid_at").isNotNull()).groupBy(
        F.to_date("paid_at").alias("date")).agg(F.sum("final_premium").alias("_prem"))
    cl = claims.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count("*").alias("claims_triggered"),
        F.count_if(F.col("status") == "paid").alias("claims_paid"),
        F.count_if(F.col("status") == "fraud_hold").alias("fraud_blocked"),
    )
    pay = payouts.filter((F.col("status") == "completed") & F.col("completed_at").isNotNull()).groupBy(
        F.to_date("completed_at").alias("date")).agg(F.sum("amount").alias("_pay"))
    rain = weather.filter(F.col("recorded_at").isNotNull()).groupBy(F.to_date("recorded_at").alias("date")).agg(
        F.sum("rainfall_mm").alias("_rs"), F.count("rainfall_mm").alias("_rn"),
        F.count_distinct(F.when(F.col("flood_alert"), F.col("zone_id"))).alias("zones_affected"),
    )
    out = spine
    for part in [rider_delta, new, pol_delta, prem, cl, pay, rain]:
        out = out.join(part, "date", "left")
    # The spine has one row per date, so the running totals run over days, not over fact rows.
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero_i = F.lit(0)
    prem_c = F.coalesce(F.col("_prem"), dec("0", 18, 2))
    pay_c = F.coalesce(F.col("_pay"), dec("0", 20, 2))
    avg_rain = F.when(F.col("_rn") > 0, F.round(F.col("_rs") / F.col("_rn"), 2)).otherwise(dec("0", 6, 2))
    ratio = F.when(prem_c == 0, dec("0", 6, 4)).otherwise(F.round(pay_c / prem_c, 4))
    return out.select(
        "date",
        F.sum(F.coalesce("_rd", zero_i)).over(run).cast("int").alias("total_riders"),
        F.coalesce("new_registrations", zero_i).cast("int").alias("new_registrations"),
        F.sum(F.coalesce("_pd", zero_i)).over(run).cast("int").alias("active_policies"),
        prem_c.cast("decimal(12,2)").alias("premiums_collected"),
        F.coalesce("claims_triggered", zero_i).cast("int").alias("claims_triggered"),
        F.coalesce("claims_paid", zero_i).cast("int").alias("claims_paid"),
        F.coalesce("fraud_blocked", zero_i).cast("int").alias("fraud_blocked"),
        pay_c.cast("decimal(12,2)").alias("payouts_total"),
        avg_rain.cast("decimal(6,2)").alias("avg_rainfall_mm"),
        F.coalesce("zones_affected", zero_i).cast("int").alias("zones_affected"),
        ratio.try_cast("decimal(6,4)").alias("loss_ratio"),
    )


def payout_reconciliation(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Claims whose payment ledger disagrees with their status or amount.

    Issues: paid_without_payout (status paid, no completed payout),
    payout_on_unpaid_claim (a completed payout, status not paid), paid_twice
    (more than one completed payout) and amount_mismatch (completed payouts
    do not sum to the claim amount). Payouts are reduced to one row per claim
    before the join.
    """
    done = payouts.filter(F.col("status") == "completed").groupBy("claim_id").agg(
        F.count("*").alias("completed_payouts"), F.sum("amount").alias("paid_amount")
    )
    c = claims.select(F.col("id").alias("claim_id"), "user_id", "zone_id", F.col("status").alias("claim_status"),
                      "claim_amount").join(done, "claim_id", "left")
    n = F.coalesce(F.col("completed_payouts"), F.lit(0).cast("long"))
    paid = F.col("claim_status") == "paid"
    issues = F.array_compact(F.array(
        F.when(paid & (n == 0), F.lit("paid_without_payout")),
        F.when(~F.coalesce(paid, F.lit(False)) & (n > 0), F.lit("payout_on_unpaid_claim")),
        F.when(n > 1, F.lit("paid_twice")),
        F.when((n > 0) & (F.col("paid_amount") != F.col("claim_amount")), F.lit("amount_mismatch")),
    ))
    return c.select("*", F.explode(issues).alias("issue")).select(
        "claim_id", "user_id", "zone_id", "issue", "claim_status", "claim_amount", n.alias("completed_payouts"),
        F.coalesce(F.col("paid_amount"), dec("0", 20, 2)).alias("paid_amount"),
    )


def zone_loss_ratio_weekly(policies: DataFrame, charges: DataFrame, claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Premiums collected and payouts completed per zone and ISO week (Monday start), with the loss ratio.

    Premiums are placed in the policy's zone by the week they were paid;
    payouts in the claim's zone by the week they completed. Both sides are
    grouped by (zone, week) before they meet.
    """
    pol = policies.select(F.col("id").alias("policy_id"), "zone_id")
    prem = charges.filter((F.col("payment_status") == "paid") & F.col("paid_at").isNotNull()).join(pol, "policy_id").groupBy(
        "zone_id", F.to_date(F.date_trunc("week", "paid_at")).alias("week_start")
    ).agg(F.sum("final_premium").alias("premiums"))
    cz = claims.select(F.col("id").alias("claim_id"), "zone_id")
    pay = payouts.filter((F.col("status") == "completed") & F.col("completed_at").isNotNull()).join(cz, "claim_id").groupBy(
        "zone_id", F.to_date(F.date_trunc("week", "completed_at")).alias("week_start")
    ).agg(F.sum("amount").alias("payouts"), F.count("*").alias("payout_count"))
    out = prem.join(pay, ["zone_id", "week_start"], "full")
    p = F.coalesce(F.col("premiums"), dec("0", 18, 2))
    q = F.coalesce(F.col("payouts"), dec("0", 20, 2))
    return out.select(
        "zone_id", "week_start", p.cast("decimal(20,2)").alias("premiums"), q.cast("decimal(20,2)").alias("payouts"),
        F.coalesce(F.col("payout_count"), F.lit(0).cast("long")).alias("payout_count"),
        F.when(p > 0, F.round(q / p, 4)).cast("decimal(12,4)").alias("loss_ratio"),
    )


def _admin_overview_fanout(riders, policies, charges, claims, payouts, t, admin_phone):
    people = riders.filter(F.col("phone") != admin_phone).select(F.col("id").alias("user_id"), "created_at")
    p = policies.groupBy("user_id").agg(F.count("*").alias("np"), F.count_if(F.col("status") == "active").alias("ap"))
    h = charges.groupBy("user_id").agg(F.count("*").alias("nh"), F.sum("final_premium").alias("sh"))
    c = claims.groupBy("user_id").agg(
        F.count("*").alias("nc"), F.count_if(F.col("status") == "paid").alias("pc"),
        F.count_if(F.col("status") == "fraud_hold").alias("fc"), F.sum("fraud_score").alias("sf"),
        F.count("fraud_score").alias("cf"))
    y = payouts.groupBy("user_id").agg(F.count("*").alias("ny"),
                                       F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("sy"))
    u = people.join(p, "user_id", "left").join(h, "user_id", "left").join(c, "user_id", "left").join(y, "user_id", "left")
    one = F.lit(1).cast("long")

    def m(col):
        return F.greatest(F.coalesce(F.col(col), one), one)

    week = t - F.expr(f"INTERVAL {rules.VELOCITY_DAYS} DAYS")
    zero = dec("0", 20, 2)
    agg = u.agg(
        F.count("*").alias("total_riders"),
        F.coalesce(F.sum("ap"), one * 0).alias("active_policies"),
        F.count_if(F.col("created_at") > week).alias("new_this_week"),
        F.coalesce(F.sum(F.col("sh") * m("np") * m("nc") * m("ny")), zero).alias("total_premiums"),
        F.coalesce(F.sum("nc"), one * 0).alias("total_claims"),
        F.coalesce(F.sum("pc"), one * 0).alias("paid_claims"),
        F.coalesce(F.sum("fc"), one * 0).alias("fraud_blocked"),
        F.coalesce(F.sum(F.col("sy") * m("np") * m("nh") * m("nc")), zero).alias("total_payouts"),
        F.coalesce(F.sum(F.col("sf").cast("double") * m("np") * m("nh") * m("ny"))
                   / F.sum(F.col("cf") * m("np") * m("nh") * m("ny")), F.lit(0.0)).alias("avg_fraud_score"),
    )
    denom = F.when(F.col("total_premiums") == 0, dec("1", 20, 2)).otherwise(F.col("total_premiums"))
    return agg.withColumn("loss_ratio", money(F.lit(100) * F.col("total_payouts") / denom, 12, 2)).select(
        "total_riders", "active_policies", "new_this_week", F.col("total_premiums").cast("decimal(20,2)"),
        "total_claims", "paid_claims", "fraud_blocked", F.col("total_payouts").cast("decimal(20,2)"),
        "avg_fraud_score", "loss_ratio",
    )


def fraud_log_history(logs: DataFrame) -> DataFrame:
    """Each rider's fraud checks, newest first, with every value as it was logged."""
    newest = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return logs.select(F.col("id").alias("log_id"), "user_id", F.row_number().over(newest).alias("position"), "claim_id",
                       "check_type", "risk_score", "flags", F.col("action_taken").alias("action"), "created_at")


def zone_live_claims(claims: DataFrame, riders: DataFrame, t: Column, zone_id: int | None = None) -> DataFrame:
    """Claims created in the two minutes up to t, with their riders; claims of unknown riders are left out."""
    new = claims.filter((F.col("created_at") > t - F.expr("INTERVAL 2 MINUTES")) & (F.col("created_at") <= t))
    if zone_id is not None:
        new = new.filter(F.col("zone_id") == zone_id)
    who = riders.select(F.col("id").alias("user_id"), "full_name", "phone")
    return new.join(who, "user_id").select(
        F.col("id").alias("claim_id"), "zone_id", "claim_number", "policy_id", "user_id", "full_name", "phone",
        "trigger_type", "claim_amount", "fraud_score", "status", "created_at")


def cover_retention(policies: DataFrame, t: Column) -> DataFrame:
    """Per week in which riders first bought cover and each week since: how many of them bought, and for how much."""
    monday = F.to_date(F.date_trunc("week", "start_date"))
    bought = policies.filter((F.col("created_at") <= t) & (F.col("start_date") <= F.to_date(t))).groupBy(
        "user_id", monday.alias("week")).agg(F.sum("weekly_premium").alias("premium"))
    joined = bought.groupBy("user_id").agg(F.min("week").alias("joined_week"))
    active = bought.join(joined, "user_id").groupBy("joined_week", "week").agg(
        F.count("*").alias("buyers"), F.sum("premium").alias("premium"))
    weeks = F.sequence(F.col("joined_week"), F.to_date(F.date_trunc("week", t)), F.expr("INTERVAL 7 DAYS"))
    cells = joined.groupBy("joined_week").agg(F.count("*").alias("riders")).withColumn("week", F.explode(weeks))
    return cells.join(active, ["joined_week", "week"], "left").select(
        "joined_week", (F.datediff("week", "joined_week") / 7).cast("int").alias("weeks_later"), "riders",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("premium", F.lit(0)).cast("decimal(20,2)").alias("premium"))
