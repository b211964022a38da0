"""Writers: every ledger and snapshot job is safe to rerun at the same instant."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from parasol.plans import claims as claim_jobs
from parasol.plans import pricing as pricing_jobs
from parasol.plans import trust as trust_jobs
from tiny import T0, claim, d, policy, reading, rider, utc, write_tables, zone


def test_policy_enrolment_writes_once(spark, tmp_path):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1), rider(2, zone_id=None), rider(3)],
                      policies=[policy(9, 3, created=T0 - timedelta(days=1))])
    req = spark.createDataFrame([(1, None, None, 1), (2, None, None, 2), (3, None, None, 3)],
                                "user_id long, zone_id long, coverage_amount decimal(10,2), seq long")
    out = str(tmp_path / "out")
    got = {r.user_id: r.reason for r in pricing_jobs.run_policy_enrolment(spark, tb, req, out, T0).collect()}
    assert got == {1: None, 2: "no_zone", 3: "live_policy"}
    pricing_jobs.run_policy_enrolment(spark, tb, req, out, T0)
    pol = spark.read.parquet(f"{out}/policies")
    charges = spark.read.parquet(f"{out}/premium_charges")
    assert pol.count() == 1 and charges.count() == 1
    row = charges.join(pol.select(F.col("id").alias("policy_id"), "weekly_premium"), "policy_id").first()
    assert row.base_rate == (row.weekly_premium * d("0.6")).quantize(d("0.01")) and row.payment_status == "paid"
    assert pol.first().policy_number.startswith("POL-2024-")


def test_review_approvals_are_paid_once(spark, tmp_path):
    tb = write_tables(spark, riders=[rider(1, upi_id="r1@upi")], claims=[claim(1, 1, T0 - timedelta(days=2), status="pending")],
                      claim_reviews=[{"review_id": 1, "claim_id": 1, "status": "approved", "reviewer": "ops",
                                      "reviewed_at": T0 - timedelta(days=1)},
                                     {"review_id": 2, "claim_id": 99, "status": "approved", "reviewer": "ops",
                                      "reviewed_at": T0 - timedelta(days=1)}])
    out = str(tmp_path / "out")
    first = claim_jobs.run_claim_review_apply(spark, tb, out, T0)
    assert first["payouts"].count() == 1 and [r.reason for r in first["refused"].collect()] == ["unknown_claim"]
    assert first["claims"].filter("id = 1").first().status == "paid"
    second = claim_jobs.run_claim_review_apply(spark, tb, out, T0)
    assert second["payouts"].count() == 0 and second["claims"].filter("id = 1").first().status == "paid"


DAYS = [0, 0, 1, -1]  # runs at t, again at t, a day later and a day earlier


def test_riders_hold_one_policy_and_one_cover_whatever_the_runs(spark, tmp_path):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1)])
    req = spark.createDataFrame([(1, None, 5000, 1), (1, None, 2000, 2)],
                                "user_id long, zone_id long, coverage_amount int, seq long").selectExpr(
        "user_id", "zone_id", "cast(coverage_amount as decimal(10,2)) coverage_amount", "seq")
    cover = spark.createDataFrame([(1, 6, 1)], "user_id long, hours int, seq long")
    out = str(tmp_path / "out")
    first = pricing_jobs.run_policy_enrolment(spark, tb, req, out, T0)
    assert {(r.decision, r.reason) for r in first.collect()} == {("admitted", None), ("refused", "duplicate_request")}
    assert first.count() == 2
    for n in DAYS:
        pricing_jobs.run_policy_enrolment(spark, tb, req, out, T0 + timedelta(days=n))
        pricing_jobs.run_hourly_cover_activation(spark, tb, cover, out, T0 + timedelta(hours=n))
    policies = spark.read.parquet(f"{out}/policies").collect()
    assert [int(p.coverage_amount) for p in policies] == [5000]
    assert spark.read.parquet(f"{out}/premium_charges").count() == 1
    assert spark.read.parquet(f"{out}/hourly_covers").count() == 1


def test_settlement_without_due_covers(spark, tmp_path):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1)])
    assert pricing_jobs.run_hourly_cover_settlement(spark, tb, str(tmp_path / "out"), T0).count() == 0


def test_hourly_cover_activation_and_settlement_once(spark, tmp_path):
    start = T0 - timedelta(hours=2)
    cover = {"id": 1, "user_id": 2, "zone_id": 1, "duration_hours": 3, "premium_paid": d("20"), "coverage_amount": d("600"),
             "activated_at": start, "expires_at": start + timedelta(hours=3), "status": "active", "created_at": start}
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1), rider(2)], hourly_covers=[cover],
                      weather_readings=[reading(1, 1, start + timedelta(hours=1), "65")])
    req = spark.createDataFrame([(1, 3, 1), (2, 1, 2), (1, 6, 3)], "user_id long, hours int, seq long")
    out = str(tmp_path / "out")
    got = {(r.user_id, r.reason) for r in pricing_jobs.run_hourly_cover_activation(spark, tb, req, out, T0).collect()}
    assert got == {(1, None), (2, "live_cover"), (1, "duplicate_request")}
    pricing_jobs.run_hourly_cover_activation(spark, tb, req, out, T0)
    assert spark.read.parquet(f"{out}/hourly_covers").count() == 1
    assert pricing_jobs.run_hourly_cover_settlement(spark, tb, out, T0).count() == 1
    assert pricing_jobs.run_hourly_cover_settlement(spark, tb, out, T0 + timedelta(minutes=1)).count() == 0


def test_weekly_trust_rerun_adds_nothing(spark, tmp_path):
    tb = write_tables(spark, riders=[rider(1, trust=60)], policies=[policy(1, 1, created=T0 - timedelta(days=3))])
    out = str(tmp_path / "out")
    assert trust_jobs.run_weekly_trust_update(spark, tb, out, T0).count() == 1
    assert trust_jobs.run_weekly_trust_update(spark, tb, out, T0).count() == 0


def test_claim_blocked_by_the_model_alone_is_logged_so(spark):
    from parasol.functions.expressions import ts
    from parasol.operators import claims, fraud

    new = spark.sql("""SELECT 5L claim_id, 'CLM-5' claim_number, 1L user_id, 0 duplicate_score, 0 velocity_score,
                       0 zone_mismatch_score, 1500 claim_amount, 'rainfall' trigger_type""")
    scored = fraud.layer_on_sweep(new, spark.sql("SELECT 5L claim_id, 9.0D fraud_score"))
    log = claims.fraud_log_rows(scored, ts(T0)).first()
    assert (log.check_type, log.action_taken, log.model_output) == ("isolation_forest", "blocked", '{"fraud_score":9.0}')
    assert [f.type for f in log.flags] == ["isolation_forest"]


def test_saved_rows_leave_no_shuffle_files(spark):
    from parasol.session import saved

    files = lambda: {f.getName() for f in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles())
        if f.getName().startswith("shuffle_")}
    before = files()
    kept = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "kept")
    assert not files() - before
    assert kept.count() == 7
