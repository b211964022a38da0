"""Built flood forecasts: what they may know, how good they are, and the table they are written to."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from parasol.plans.forecast import forecast_build, predicted_claims, run_forecast_build, zone_forecast
from parasol.sources.current import CurrentTables
from tiny import T0, reading, utc, write_tables, zone


def rows(df):
    return {(r.zone_id, r.issue_date, r.forecast_date): (r.disruption_probability, r.predicted_rainfall_mm, r.risk_level)
            for r in df.collect()}


def test_only_readings_known_at_the_issue_count(spark):
    zones = [zone(1), zone(2), zone(3, active=False), zone(4, active=None)]
    known = [reading(i, 1, utc(2024, 2, 1 + i, 9), 80 if i % 3 == 0 else 5) for i in range(9)]
    later = [reading(20, 1, utc(2024, 2, 10, 0), 90), reading(21, 2, utc(2024, 2, 11, 12), 90),
             reading(22, 1, utc(2024, 2, 5, 9), 95) | {"created_at": utc(2024, 2, 10, 0)}]
    got = rows(forecast_build(spark, write_tables(spark, zones=zones, weather_readings=known), T0))
    changed = rows(forecast_build(spark, write_tables(spark, zones=zones, weather_readings=known + later), T0))
    days = [date(2024, 2, 12) - timedelta(days=i) for i in range(31)]
    assert set(got) == {(z, d, d + timedelta(days=a)) for z in (1, 2) for d in days for a in range(3)}
    assert {k: v for k, v in got.items() if k[1] <= date(2024, 2, 10)} == {k: v for k, v in changed.items() if k[1] <= date(2024, 2, 10)}
    assert got != changed
    assert all(0 <= p <= 1 and mm >= 0 for p, mm, _ in changed.values())


def test_no_readings_at_all(spark):
    got = rows(forecast_build(spark, write_tables(spark, zones=[zone(1)]), T0))
    assert len(got) == 93 and len(set(got.values())) == 1
    assert forecast_build(spark, write_tables(spark), T0).count() == 0


def test_error_against_the_share_of_flooded_days(spark, sf):
    built = forecast_build(spark, sf, utc(2024, 3, 28, 6)).cache()
    r = spark.read.parquet(f"{sf}/weather_readings.parquet").withColumn("day", F.to_date("recorded_at"))
    flooded = (F.max("rainfall_mm") >= 60).cast("double")
    true = r.groupBy("zone_id", F.col("day").alias("forecast_date")).agg(flooded.alias("true"))
    known = F.date_add(F.greatest("day", F.to_date("created_at")), 1)
    share = r.withColumn("known", known).join(F.broadcast(built.select("issue_date").distinct()), F.col("known") <= F.col("issue_date"))
    share = share.groupBy("issue_date", "zone_id", "day").agg(flooded.alias("y")).groupBy("issue_date").agg(F.avg("y").alias("share"))
    error = lambda p: F.avg((F.col(p) - F.col("true")) ** 2)
    n, mine, plain = built.join(true, ["zone_id", "forecast_date"]).join(share, "issue_date").agg(
        F.count("*"), error("disruption_probability"), error("share")).first()
    assert n >= 1000 and mine <= 1.05 * plain
    level = F.array_position(F.array(*map(F.lit, ("LOW", "MEDIUM", "HIGH", "EXTREME"))), F.col("risk_level"))
    ends = built.groupBy(level.alias("level")).agg(F.min("disruption_probability"), F.max("disruption_probability")).orderBy("level").collect()
    assert all(a[2] < b[1] for a, b in zip(ends, ends[1:]))


def test_forecast_table_holds_the_newest_issue(spark, tmp_path):
    given = {"zone_id": 1, "forecast_date": date(2024, 2, 13), "risk_level": "HIGH", "created_at": utc(2024, 2, 1)}
    tb = write_tables(spark, zones=[zone(1), zone(2)], weather_readings=[reading(1, 1, utc(2024, 2, 10, 9), 70)],
                      risk_forecasts=[given, given | {"forecast_date": date(2024, 3, 1)}])
    out = str(tmp_path / "out")
    assert run_forecast_build(spark, tb, out, T0).count() == 6
    assert run_forecast_build(spark, tb, out, T0 + timedelta(hours=3)).count() == 0
    assert run_forecast_build(spark, tb, out, T0 + timedelta(days=1)).count() == 6
    now = CurrentTables(spark, tb, out)
    stored = now.risk_forecasts.collect()
    assert len(stored) == len({(r.zone_id, r.forecast_date) for r in stored}) == 9
    assert {r.created_at.day for r in stored if r.forecast_date == date(2024, 2, 13)} == {13}
    after = T0 + timedelta(days=1)
    assert {r.source for r in zone_forecast(spark, now, after).collect()} == {"stored"}
    assert predicted_claims(spark, now, after).count() == 2
