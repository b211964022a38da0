"""Hand-worked values at thresholds, window edges and rounding boundaries."""

from datetime import timedelta

from pyspark.sql import functions as F

from parasol.functions.expressions import ts
from parasol.operators import fraud, pricing, trust
from parasol.plans import claims as claim_jobs
from parasol.plans import pricing as pricing_jobs
from tiny import T0, claim, d, policy, reading, rider, utc, volume, write_tables, zone


def test_formula_and_rate_card_examples(spark):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1, risk="4.5"), rider(2)],
                      claims=[claim(1, 2, T0 - timedelta(days=1))], weather_readings=[reading(1, 1, T0, "25")])
    got = {r.user_id: r.premium for r in pricing_jobs.formula_premium(spark, tb, T0).collect()}
    assert got == {1: d("69.73"), 2: d("75.73")}
    card = {r.user_id: r.premium for r in pricing_jobs.actuarial_premium(spark, tb, T0).collect()}
    assert card[1] == d("63.95")


def test_hourly_packages_at_rain_bands(spark):
    for rain, want in [("15", ["7.40", "19.98", "35.52"]), ("30", ["8.88", "23.98", "42.62"]),
                       ("30.01", ["11.10", "29.97", "53.28"])]:
        tb = write_tables(spark, zones=[zone(1)], riders=[rider(1)], weather_readings=[reading(1, 1, T0, rain)])
        rows = sorted(pricing_jobs.hourly_quotes(spark, tb, T0).collect(), key=lambda r: r.hours)
        assert [str(r.premium) for r in rows] == want


def test_trust_tier_edges(spark):
    tb = write_tables(spark, riders=[rider(1, trust=24), rider(2, trust=25), rider(3, trust=84), rider(4, trust=85)])
    got = {r.user_id: (r.tier, r.next_tier, r.points_needed) for r in trust.trust_tiers(tb.riders).collect()}
    assert got == {1: ("New", "Building", 1), 2: ("Building", "Good", 20), 3: ("Trusted", "Elite", 1),
                   4: ("Elite", None, None)}


def test_fold_clamps_at_every_step(spark):
    tb = write_tables(spark, riders=[rider(1, trust=50)], claims=[
        claim(1, 1, utc(2024, 2, 1), score="8"), claim(2, 1, utc(2024, 2, 2), score="8"),
        claim(3, 1, utc(2024, 2, 3), score="0")])
    summary, hist = trust.claim_trust_update(tb.riders, tb.claims, ts(T0))
    assert [r.new_score for r in hist.orderBy("created_at").collect()] == [25, 0, 2]
    assert summary.first().new_score == 2


def test_weekly_reward_then_renewal_is_clamped(spark):
    tb = write_tables(spark, riders=[rider(1, trust=95)], policies=[
        policy(1, 1, start=T0.date(), end=T0.date() + timedelta(days=7), created=T0 - timedelta(hours=1))])
    summary, hist = trust.weekly_trust_update(tb.riders, tb.policies, tb.claims, ts(T0))
    assert [r.new_score for r in hist.orderBy("reason").collect()] == [100, 100]
    assert summary.first().events == 2


def test_rule_score_steps(spark):
    base = T0 - timedelta(days=2)
    rows = [claim(i + 1, 1, base + timedelta(minutes=30 * i)) for i in range(7)]
    tb = write_tables(spark, riders=[rider(1)], claims=rows)
    got = {r.claim_id: (r.duplicate_score, r.velocity_score) for r in fraud.claim_rule_scores(tb.claims, tb.riders).collect()}
    assert [got[i][0] for i in range(1, 5)] == [0, 4, 8, 8]
    assert [got[i][1] for i in range(2, 8)] == [0, 2, 2, 5, 5, 7]


def test_same_instant_claims_see_smaller_ids(spark):
    tb = write_tables(spark, riders=[rider(1)], claims=[claim(5, 1, T0), claim(3, 1, T0)])
    got = {r.claim_id: r.duplicate_score for r in fraud.claim_rule_scores(tb.claims, tb.riders).collect()}
    assert got == {3: 0, 5: 4}


def test_replay_emits_every_four_hours(spark):
    start = utc(2024, 2, 12, 0, 0)
    tb = write_tables(
        spark, zones=[zone(1)], riders=[rider(1)],
        policies=[policy(1, 1, created=start - timedelta(days=1), end=start.date() + timedelta(days=3))],
        weather_readings=[reading(1, 1, start - timedelta(minutes=5), "80")],
        volume_readings=[volume(1, 1, start - timedelta(minutes=5), 200)])
    out = claim_jobs.claim_replay(spark, tb, start, start + timedelta(hours=24)).orderBy("created_at").collect()
    hours = [(r.created_at.replace(tzinfo=None) - start.replace(tzinfo=None)).total_seconds() / 3600 for r in out]
    assert hours == [0, 4, 8, 12, 16, 20, 24]
    assert [float(r.fraud_score) for r in out] == [0, 4, 4, 4, 5, 5, 7]


def test_sweep_rerun_adds_nothing(spark, tmp_path):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1), rider(2)],
                      policies=[policy(1, 1), policy(2, 2, cover=3000)],
                      weather_readings=[reading(1, 1, T0 - timedelta(minutes=10), "75")])
    first = claim_jobs.run_claim_sweep(spark, tb, str(tmp_path / "ledger"), T0)
    assert first["claims"].count() == 2 and first["payouts"].count() == 2
    again = claim_jobs.run_claim_sweep(spark, tb, str(tmp_path / "ledger"), T0)
    assert all(df.count() == 0 for df in again.values())


def test_anomaly_score_law(spark):
    model = fraud.IsolationForestModel([0] * 6, [1] * 6, 256, {}, 0.0, -0.5, 0.5, 1, 0.0)
    row = spark.createDataFrame([(1, 0.1, 1)], "claim_id long, raw_score double, uplift int")
    span = max(model.raw_max - model.raw_min, 0.001)
    base = row.select((F.round(F.lit(10.0) * (1 - (F.col("raw_score") - model.raw_min) / span), 2)).alias("b")).first().b
    assert base == 4.0 and base + 1 == 5.0


def test_leaderboard_ties_share_rank(spark):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1, trust=90), rider(2, trust=90), rider(3, trust=80)])
    got = {r.user_id: r.rank for r in trust.trust_leaderboard(tb.riders, tb.zones).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_volume_drop_rounding_and_anomaly(spark):
    from parasol.operators.readings import normalize_volume

    tb = write_tables(spark, volume_readings=[volume(1, 1, T0, 120, 200), volume(2, 1, T0, 121, 200),
                                              volume(3, 1, T0, 250, 200), volume(4, 1, T0, 10, 0),
                                              volume(5, 1, T0, 90, None)])
    ok, bad = normalize_volume(tb.volume_readings)
    got = {r.id: (r.drop_percentage, r.is_anomaly, r.baseline_volume) for r in ok.collect()}
    assert got[1] == (d("40.00"), True, 200) and got[2] == (d("39.50"), False, 200)
    assert got[3][0] == d("-25.00") and got[5] == (d("40.00"), True, 150)
    assert [r.reason for r in bad.collect()] == ["zero_baseline"]


def test_hourly_settlement_window_is_half_open(spark):
    start = utc(2024, 2, 12, 1, 0)
    cover = {"id": 1, "user_id": 1, "zone_id": 1, "duration_hours": 3, "premium_paid": d("20"),
             "coverage_amount": d("600"), "activated_at": start, "expires_at": start + timedelta(hours=3),
             "status": "active", "created_at": start}
    tb = write_tables(spark, hourly_covers=[cover], weather_readings=[
        reading(1, 1, start + timedelta(hours=3), "90"), reading(2, 1, start + timedelta(hours=2), "59.99")])
    assert pricing.settle_hourly_cover(tb.hourly_covers, tb.weather_readings, ts(T0)).count() == 0


def test_compat_reads_zero_trust_as_fifty(spark):
    tb = write_tables(spark, riders=[rider(1, trust=0)], claims=[claim(1, 1, T0 - timedelta(days=1), score="0")])
    plain, _ = trust.claim_trust_update(tb.riders, tb.claims, ts(T0))
    compat, _ = trust.claim_trust_update(tb.riders, tb.claims, ts(T0), compat=True)
    assert plain.first().new_score == 2 and compat.first().new_score == 52


def test_typed_scan_of_json(spark, tmp_path):
    from parasol.sources.tables import load_table

    path = tmp_path / "zones.json"
    path.write_text('{"id": 1, "name": "Kurla", "city": "Mumbai", "flood_risk_score": 8.5, "zone_multiplier": 1.85}\n')
    df = load_table(spark, "zones", str(path), "json")
    row = df.first()
    assert row.flood_risk_score == d("8.50") and row.is_active is None and "latitude" in df.columns


def test_narrow_lookback_buckets_give_the_same_counts(spark, data_dir):
    from parasol.operators.lookback import Spec, lookback
    from parasol.sources.tables import Tables

    claims = Tables(spark, f"{data_dir}/sf0.01").claims.select("id", "user_id", "trigger_type", "created_at")
    specs = [Spec("n7", 7 * 86_400_000_000), Spec("n6h", 6 * 3_600_000_000, same=("trigger_type",))]
    wide = lookback(claims, "user_id", "created_at", "id", specs).select("id", "n7", "n6h")
    narrow = lookback(claims, "user_id", "created_at", "id", specs, bucket_us=86_400_000_000).select("id", "n7", "n6h")
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_interrupted_sweep_is_completed_by_rerun(spark, tmp_path):
    import shutil

    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1), rider(2)],
                      policies=[policy(1, 1), policy(2, 2, cover=3000)],
                      weather_readings=[reading(1, 1, T0 - timedelta(minutes=10), "75")])
    full = str(tmp_path / "full")
    first = claim_jobs.run_claim_sweep(spark, tb, full, T0)
    # A ledger holding only the claims, as if the run had stopped before the logs and payouts were written.
    part = tmp_path / "part"
    part.mkdir()
    shutil.copytree(f"{full}/claims", part / "claims")
    again = claim_jobs.run_claim_sweep(spark, tb, str(part), T0)
    assert again["claims"].count() == 0
    assert again["payouts"].count() == first["payouts"].count() == 2
    assert again["fraud_logs"].count() == 2
