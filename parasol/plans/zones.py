"""Zone jobs: latest readings, triggers, who is owed now, reading history and conditions.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame. ``t`` is the evaluation instant; nothing reads the clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.rules import DEFAULT_AS_OF
from parasol.functions.expressions import ts
from parasol.operators import asof, claims, readings
from parasol.session import ensure_utc
from parasol.sources.tables import Tables


def _tables(spark: SparkSession, root: str | Tables) -> Tables:
    ensure_utc(spark)
    return root if isinstance(root, Tables) else Tables(spark, root)


def latest_weather(tb: Tables, t) -> DataFrame:
    return readings.zone_latest_weather(tb.weather_readings, tb.zones, ts(t))


def latest_volume(tb: Tables, t) -> DataFrame:
    return readings.zone_latest_volume(tb.volume_readings, tb.zones, ts(t))


def triggers_at(tb: Tables, t) -> DataFrame:
    return readings.trigger_status(tb.zones, latest_weather(tb, t), latest_volume(tb, t))


def zone_latest_weather(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest weather reading in force for each zone at t."""
    return latest_weather(_tables(spark, root), t)


def zone_latest_volume(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest valid order-volume reading and its drop for each zone at t."""
    return latest_volume(_tables(spark, root), t)


def trigger_status(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every zone's trigger type and payout ratio at t."""
    return triggers_at(_tables(spark, root), t).drop("weather_reading_id")


def owed_now(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live policies in triggered active zones with the amount the trigger pays."""
    tb = _tables(spark, root)
    out = claims.owed_now(triggers_at(tb, t), tb.policies, tb.riders, ts(t), zones=tb.zones)
    return out.select(
        "policy_id", "user_id", "zone_id", "trigger_type", "coverage_amount", "amount", "full_name", "phone", "upi_id"
    )


def zone_weather_history(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 48) -> DataFrame:
    """The k newest weather readings of each zone."""
    return readings.weather_history(_tables(spark, root).weather_readings, ts(t), k)


def zone_recent_weather(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, k: int = 24) -> DataFrame:
    """Zone profiles with their k newest readings nested, newest first."""
    tb = _tables(spark, root)
    return readings.zone_recent_weather(tb.zones, tb.weather_readings, ts(t), k)


def zone_volume_trend(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly mean order volume and drop per zone over the last 24 hours."""
    return readings.volume_trend(_tables(spark, root).volume_readings, ts(t))


def zone_conditions(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weather banner, rain status and risk band per zone."""
    tb = _tables(spark, root)
    return readings.zone_conditions(tb.zones, latest_weather(tb, t))


def claim_reading_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with the weather reading in force in its zone at its own creation time."""
    tb = _tables(spark, root)
    facts = tb.claims.select(F.col("id").alias("claim_id"), "zone_id", "created_at")
    out = asof.asof_join(facts, tb.weather_readings, "zone_id", "created_at", ["rainfall_mm"])
    return out.select(
        "claim_id", "zone_id", "created_at", F.col("r_id").alias("reading_id"),
        F.col("r_recorded_at").alias("recorded_at"), F.col("r_rainfall_mm").alias("rainfall_mm"),
    )
