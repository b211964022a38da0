"""Landing jobs: provider weather messages and order counts into typed readings.

Both return (readings, quarantine). Redeliveries count once, rejected rows go
to the quarantine once each with a single reason, and the writers append with
the keys already present skipped, so a rerun writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.operators.readings import normalize_volume
from parasol.sources import ledger
from parasol.functions.joins import small

# The provider payload fields the readings use; everything else (station, alerts, ...) is kept as raw text.
PAYLOAD_SCHEMA = (
    "rain struct<`1h`:double,`3h`:double>, wind struct<speed:double>, main struct<humidity:double>, visibility double"
)

READING_COLUMNS = ["message_id", "zone_id", "recorded_at", "received_at", "rainfall_mm", "rainfall_1h", "rainfall_24h",
                   "wind_speed", "humidity", "visibility", "flood_alert", "raw_data"]


def first_delivery(feed: DataFrame) -> DataFrame:
    """One row per message id: the copy that landed first (a partial aggregate, so hot ids never pile up)."""
    best = feed.groupBy("message_id").agg(F.min(F.struct("received_at", "zone_id", "recorded_at", "payload")).alias("_m"))
    return best.select("message_id", "_m.received_at", "_m.zone_id", "_m.recorded_at", "_m.payload")


def _num(col, scale: int, precision: int):
    """``col`` as a decimal; NULL if it doesn't fit."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def normalize_weather(messages: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and validate one message per row; returns (readings, quarantine).

    A message with a measure too large for its column is rejected as
    out_of_range, so that one faulty station can't stop the feed.
    """
    z = small(zones.select(F.col("id").alias("zone_id"), F.col("is_active").alias("_active"), F.lit(True).alias("_known")))
    m = messages.join(z, "zone_id", "left").withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
    r1, r3 = F.col("_p.rain.`1h`"), F.col("_p.rain.`3h`")
    rain = F.when(r3.isNotNull() & (r3 != 0), r3).when(r1.isNotNull() & (r1 != 0), r1).otherwise(F.lit(0.0))
    vis = F.col("_p.visibility")
    vis_m = F.when(vis.isNull() | (vis == 0), F.lit(10000.0)).otherwise(vis)
    measures = {
        "rainfall_mm": _num(rain, 2, 6),
        "rainfall_1h": _num(F.coalesce(r1, F.lit(0.0)), 2, 6),
        "rainfall_24h": _num(F.when(r3.isNotNull() & (r3 != 0), r3 * 8).otherwise(F.lit(0.0)), 2, 6),
        "wind_speed": _num(F.coalesce(F.col("_p.wind.speed") * 3.6, F.lit(0.0)), 2, 5),
        "humidity": _num(F.coalesce(F.col("_p.main.humidity"), F.lit(0.0)), 2, 5),
        "visibility": _num(vis_m / 1000.0, 2, 6),
    }
    m = m.withColumns(measures)
    reason = (
        F.when(F.json_object_keys("payload").isNull(), "bad_json")
        .when(F.col("zone_id").isNull(), "no_zone")
        .when(F.col("recorded_at").isNull(), "no_time")
        .when(F.col("_known").isNull(), "unknown_zone")
        .when(~F.coalesce(F.col("_active"), F.lit(False)), "inactive_zone")
        .when(F.array_contains(F.array(*[F.col(c).isNull() for c in measures]), True), "out_of_range")
    )
    m = m.withColumn("reason", reason)
    readings = m.filter(F.col("reason").isNull()).withColumns({
        "raw_data": F.col("payload"), "flood_alert": F.col("rainfall_mm") >= rules.RAIN_TRIGGER_MM}).select(*READING_COLUMNS)
    quarantine = m.filter(F.col("reason").isNotNull()).select(
        "message_id", "zone_id", "recorded_at", "received_at", "reason", "payload"
    )
    return readings, quarantine


def weather_feed_ingest(feed: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    return normalize_weather(first_delivery(feed), zones)


def write_weather(readings: DataFrame, quarantine: DataFrame, out_dir: str, among: Column | None = None) -> dict[str, DataFrame]:
    """Append readings and quarantine, skipping message ids either already holds.

    ``among`` narrows the rows written before in which a message's copy can be.
    """
    base = out_dir.rstrip("/")
    spark = readings.sparkSession
    for name in ("weather_readings", "weather_quarantine"):
        old = ledger.read_ledger(spark, f"{base}/{name}")
        if old is not None:
            done = (old if among is None else old.filter(among)).select("message_id")
            readings, quarantine = (df.join(done, "message_id", "left_anti") for df in (readings, quarantine))
    return {
        "weather_readings": ledger.append_ledger(
            readings.withColumn("recorded_date", F.to_date("recorded_at")), f"{base}/weather_readings", "message_id",
            partition_by=["recorded_date"], among=among),
        "weather_quarantine": ledger.append_ledger(quarantine, f"{base}/weather_quarantine", "message_id", among=among),
    }


def volume_ingest(volumes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct landed counts to volume readings with drop and anomaly flag; invalid rows quarantined."""
    return normalize_volume(volumes.dropDuplicates(["id"]))


def write_volume(readings: DataFrame, quarantine: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    base = out_dir.rstrip("/")
    return {
        "volume_readings": ledger.append_ledger(readings, f"{base}/volume_readings", "id"),
        "volume_quarantine": ledger.append_ledger(quarantine, f"{base}/volume_quarantine", "id"),
    }
