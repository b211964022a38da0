"""Zone-level sides are broadcast however large the readings are; policies are never shuffled by zone."""

from parasol.functions.joins import small
from parasol.plans import zones


def test_small_goes_by_the_bounding_table(spark):
    one, many = spark.range(10), spark.range(10**9)
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(small(one)) and not hinted(small(many)) and hinted(small(many, per=one))
    assert not hinted(small(one, limit=10)) and not hinted(small(one, per=one, times=10**9))


def test_owed_now_broadcasts_the_zones(spark, sf):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = zones.owed_now(spark, sf)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [zone_id" in plan
