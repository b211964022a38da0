"""Daily flood forecasts from past readings, issued at midnight UTC for the day that begins and the two after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import dec, midnight
from parasol.functions.joins import small

DAYS_AHEAD = 3
_WEIGHT = 60  # a zone, or a kind of day, weighs as much as the whole portfolio once it has this many days
_STEPS = [(0.5, "EXTREME"), (0.25, "HIGH"), (0.1, "MEDIUM")]  # least probability of each risk level above LOW


def _band(rain: Column) -> Column:
    """What the last day before a forecast was like: without readings, dry, wet or flooded."""
    return F.when(rain.isNull(), 0).when(rain < 10, 1).when(rain < rules.RAIN_TRIGGER_MM, 2).otherwise(3)


def _rates(days: DataFrame, *keys: str) -> DataFrame:
    tag = "_".join(["", *keys[1:]])
    return days.groupBy(*keys).agg(F.count("*").alias(f"n{tag}"), F.avg(F.col("flooded").cast("double")).alias(f"p{tag}"),
                                   F.avg("rain").alias(f"mm{tag}"))


def build_forecasts(zones: DataFrame, readings: DataFrame, t: Column, issues: int = 31) -> DataFrame:
    """Forecasts for every active zone as the last ``issues`` midnights up to ``t`` would have given them.

    A zone's own share of flooded days (a reading of 60 mm or more) is drawn
    towards the share of all zones and scaled by how often a day like the
    last one was followed by a flood. Each issue learns only from readings
    recorded and stored before it, late ones included once they are stored.
    Before there are any, the zone's flood risk score decides.

    Readings are brought down to one row per zone, day and day of storage
    before anything else; only those rows are repeated for each issue.
    Rows: zone_id, issue_date, forecast_date, disruption_probability,
    predicted_rainfall_mm, risk_level.
    """
    newest = F.to_date(t)
    oldest = F.date_sub(newest, issues - 1)
    day = F.to_date("recorded_at")
    stored = readings.where("zone_id is not null and rainfall_mm is not null").where(
        (F.col("recorded_at") < midnight(newest)) & (F.col("created_at") < midnight(newest)))
    days = stored.groupBy("zone_id", day.alias("day"), F.date_add(F.greatest(day, F.to_date("created_at")), 1).alias("known")).agg(
        F.max("rainfall_mm").cast("double").alias("rain"))
    eve = days.where("known = date_add(day, 1)").select("zone_id", F.col("known").alias("morning"), _band(F.col("rain")).alias("band"))

    past = days.withColumn("issue_date", F.explode(F.sequence(F.greatest("known", oldest), newest))).groupBy(
        "issue_date", "zone_id", "day").agg(F.max("rain").alias("rain"))
    past = past.withColumn("flooded", F.col("rain") >= rules.RAIN_TRIGGER_MM)
    # What was known when each past day was forecast, 0 to 2 days ahead.
    followed = past.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS_AHEAD - 1)))).withColumn(
        "morning", F.date_sub("day", F.col("ahead"))).join(eve, ["zone_id", "morning"], "left").fillna(0, ["band"])

    grid = zones.where("is_active").select(F.col("id").alias("zone_id"), F.col("flood_risk_score").cast("double").alias("risk"),
                                           F.explode(F.sequence(oldest, newest)).alias("issue_date"))
    grid = grid.join(eve.withColumnRenamed("morning", "issue_date"), ["zone_id", "issue_date"], "left").fillna(0, ["band"])
    grid = grid.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS_AHEAD - 1))))
    for rates in (_rates(past, "issue_date"), _rates(past, "issue_date", "zone_id"), _rates(followed, "issue_date", "ahead", "band")):
        keys = [c for c in rates.columns if c in grid.columns]
        grid = grid.join(small(rates), keys, "left")

    def expected(what: str) -> Column:
        """The zone's mean times the lift of its last day, both drawn towards the mean of all zones."""
        mean = F.col(what)
        drawn = [(F.coalesce(F.col(f"n_{k}") * F.col(f"{what}_{k}"), F.lit(0.0)) + _WEIGHT * mean)
                 / (F.coalesce(F.col(f"n_{k}"), F.lit(0)) + _WEIGHT) for k in ("zone_id", "ahead_band")]
        return F.when(mean > 0, drawn[0] * drawn[1] / mean).when(mean == 0, 0.0)

    chance = F.round(F.least(F.coalesce(expected("p"), F.col("risk") / 10), F.lit(1.0)), 2).cast("decimal(4,2)")
    rain = F.least(F.coalesce(expected("mm"), 8.5 * F.col("risk")), F.lit(9999.0))
    level = F.lit("LOW")
    for least, name in reversed(_STEPS):
        level = F.when(F.col("disruption_probability") >= dec(least, 4, 2), name).otherwise(level)
    return grid.select("zone_id", "issue_date", F.date_add("issue_date", F.col("ahead")).alias("forecast_date"),
                       chance.alias("disruption_probability"), F.round(F.greatest(rain, F.lit(0.0)), 2).cast("decimal(6,2)")
                       .alias("predicted_rainfall_mm")).withColumn("risk_level", level)


def forecast_rows(built: DataFrame) -> DataFrame:
    """Built forecasts as rows of the forecast table, created at their issue's midnight.

    The confidence falls by 15 points for each day ahead.
    """
    ahead = F.date_diff("forecast_date", "issue_date")
    advice = F.when(F.col("risk_level").isin("HIGH", "EXTREME"), "demand").when(F.col("risk_level") == "MEDIUM", "weekly").otherwise("none")
    return built.select("zone_id", "forecast_date", "risk_level", "predicted_rainfall_mm",
                        (80 - 15 * ahead).cast("int").alias("confidence_pct"), "disruption_probability",
                        advice.alias("recommended_coverage"), midnight(F.col("issue_date")).alias("created_at"))
