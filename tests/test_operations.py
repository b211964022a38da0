"""Jobs that share one folder keep each other's changes, in any order, and finish what a stopped run began."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from parasol.plans import claims, pricing, trust
from parasol.plans.reports import admin_overview
from parasol.sources.current import CurrentTables
from parasol.sources.tables import Tables
from oracle import rows_of_spark
from tiny import T0, claim, d, policy, reading, rider, write_tables, zone

REQUEST = "user_id long, zone_id long, coverage_amount decimal(10,2), seq long"


def review(rid, claim_id, status, at=T0 - timedelta(days=1)):
    return {"review_id": rid, "claim_id": claim_id, "status": status, "reviewer": "ops", "reviewed_at": at}


def test_rejected_and_held_claims_are_not_paid(spark, tmp_path):
    tb = write_tables(spark, riders=[rider(1)], claims=[claim(i, 1, T0 - timedelta(days=2)) for i in (1, 2, 3)],
                      claim_reviews=[review(1, 1, "rejected"), review(2, 2, "fraud_hold")])
    out = str(tmp_path)
    claims.run_claim_review_apply(spark, tb, out, T0)
    paid = claims.run_payout_settlement(spark, tb, out, T0)
    assert [r.claim_id for r in paid["payouts"].collect()] == [3]
    assert {r.id: r.status for r in paid["claims"].collect()} == {1: "rejected", 2: "fraud_hold", 3: "paid"}
    now = CurrentTables(spark, tb, out)
    assert admin_overview(spark, now, T0).count() == 1  # reports take the current tables too


def test_sold_policies_get_claims_that_reviewers_can_reject(spark, tmp_path):
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1)], weather_readings=[reading(1, 1, T0, "70")])
    out = str(tmp_path)
    pricing.run_policy_enrolment(spark, tb, spark.createDataFrame([(1, None, None, 1)], REQUEST), out, T0)
    made = claims.run_claim_sweep(spark, tb, out, T0)["claims"].collect()
    assert [c.user_id for c in made] == [1]
    later = T0 + timedelta(hours=1)
    decisions = tb.with_table("claim_reviews", spark.createDataFrame(
        [(1, made[0].id, "rejected", "no flood", "ops", None, later)], tb.claim_reviews.schema))
    claims.run_claim_review_apply(spark, decisions, out, later)
    assert CurrentTables(spark, tb, out).claims.first().status == "rejected"
    # Within four hours the same trigger makes no second claim, whatever became of the first.
    assert claims.run_claim_sweep(spark, tb, out, later)["claims"].isEmpty()


@pytest.mark.parametrize("order", [("weekly", "claims"), ("claims", "weekly")])
def test_trust_jobs_build_on_each_other(spark, tmp_path, order):
    # a claim ten days old leaves the week claim-free: +5, and +2 for the approved claim
    tb = write_tables(spark, riders=[rider(1, trust=97), rider(2, trust=10)], claims=[claim(1, 1, T0 - timedelta(days=10))],
                      policies=[policy(1, 1, created=T0 - timedelta(days=3)), policy(2, 2, created=T0 - timedelta(days=3))])
    jobs = {"weekly": trust.run_weekly_trust_update, "claims": trust.run_claim_trust_update}
    for name in [*order, *order]:
        jobs[name](spark, tb, str(tmp_path), T0)
    riders = {r.id: (r.trust_score, r.trust_level, r.claim_free_weeks) for r in CurrentTables(spark, tb, str(tmp_path)).riders.collect()}
    assert riders == {1: (100, "elite", 1), 2: (15, "new", 1)}
    assert spark.read.parquet(f"{tmp_path}/trust_history").count() == 3


def test_failed_payouts_are_made_again_once(spark, tmp_path):
    pay = lambda i, claim_id, status: {"id": i, "payout_number": f"PAY-{i}", "claim_id": claim_id, "user_id": 1, "amount": d("10"),
                                       "status": status, "created_at": T0 - timedelta(days=1)}
    tb = write_tables(spark, riders=[rider(1, upi_id="r1@upi")], claims=[claim(i, 1, T0 - timedelta(days=2), status="paid") for i in (1, 2, 3)],
                      payouts=[pay(1, 1, "failed"), pay(2, 1, "failed"), pay(3, 2, "failed"), pay(4, 2, None)])
    for _ in range(2):
        got = claims.run_payout_retry(spark, tb, str(tmp_path), T0)
    assert got["payouts"].isEmpty()
    made = spark.read.parquet(f"{tmp_path}/payouts").collect()
    assert [(p.claim_id, p.amount, p.upi_id) for p in made] == [(1, d("1500.00"), "r1@upi")]
    assert {c.id: c.approved_at is not None for c in got["claims"].collect()} == {1: True, 2: False, 3: False}


def test_missed_claims_are_made_once_and_paid(spark, tmp_path):
    # The reading of 02:10 was stored a day late, so no sweep saw it.
    late = reading(1, 1, T0 - timedelta(hours=3, minutes=50), "70", created=T0 + timedelta(days=1))
    tb = write_tables(spark, zones=[zone(1)], riders=[rider(1)], policies=[policy(1, 1)], weather_readings=[late])
    start, out = T0 - timedelta(hours=12), str(tmp_path)
    made = claims.run_missed_claims(spark, tb, out, start, T0).collect()
    assert [c.created_at.hour * 60 + c.created_at.minute for c in made] == [150]
    assert claims.run_missed_claims(spark, tb, out, start, T0).isEmpty()
    assert claims.missed_claims(spark, CurrentTables(spark, tb, out), start, T0).isEmpty()
    assert CurrentTables(spark, tb, out).claims.first().status == "paid"
    assert spark.read.parquet(f"{out}/fraud_logs").count() == spark.read.parquet(f"{out}/payouts").count() == 1


def test_backtest_at_todays_thresholds_is_the_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tb = Tables(spark, root)
    tb = tb.with_table("claims", tb.claims.filter(F.col("created_at") < F.lit(T0 - timedelta(days=7))))
    replay = claims.claim_replay(spark, tb, end=T0).groupBy("zone_id", "status").agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    tested = claims.threshold_backtest(spark, tb, end=T0)
    today = tested.filter("rain_threshold = 60 AND drop_threshold = 40").drop("rain_threshold", "drop_threshold")
    assert rows_of_spark(today) == rows_of_spark(replay) and not replay.isEmpty()
    alone = claims.threshold_backtest(spark, tb, end=T0, thresholds=[(75, 50)])
    assert rows_of_spark(alone) == rows_of_spark(tested.filter("rain_threshold = 75"))
