"""Zone readings: latest weather and order volume, history, trend, conditions and triggers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.expressions import dec
from parasol.operators.asof import latest_per_key, visible_by
from parasol.functions.joins import small


def zone_latest_weather(weather: DataFrame, zones: DataFrame, t: Column) -> DataFrame:
    """Newest visible reading per known zone; zones without one have no row."""
    rd = visible_by(weather, t).join(small(zones.select(F.col("id").alias("zone_id"))), "zone_id", "left_semi")
    best = latest_per_key(rd, ["zone_id"], ["recorded_at", "id"], ["rainfall_mm", "rainfall_24h", "flood_alert"])
    return best.select(
        "zone_id", F.col("id").alias("reading_id"), "recorded_at", "rainfall_mm", "rainfall_24h", "flood_alert"
    )


def normalize_volume(volumes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed order counts to (readings, quarantine).

    Drop from baseline = 100 x (1 - orders / baseline), rounded half up to one
    place; the anomaly flag uses the unrounded drop (>= 40, i.e. 5 x orders <=
    3 x baseline). A missing baseline reads as the default level.
    """
    base = F.coalesce(F.col("baseline_volume"), F.lit(rules.DEFAULT_BASELINE_VOLUME))
    reason = (
        F.when(F.col("recorded_at").isNull(), "no_time")
        .when(F.col("order_volume").isNull(), "no_orders")
        .when(F.col("baseline_volume") == 0, "zero_baseline")
    )
    tagged = volumes.withColumn("reason", reason)
    ok = tagged.filter(F.col("reason").isNull()).withColumn("baseline_volume", base)
    orders = F.col("order_volume").cast("decimal(20,0)")
    basel = F.col("baseline_volume").cast("decimal(20,0)")
    drop = F.lit(100) - F.lit(100).cast("decimal(3,0)") * orders / basel
    lhs = F.lit(3) * F.col("baseline_volume").cast("long") - F.lit(5) * F.col("order_volume").cast("long")
    readings = ok.select(
        "id", "zone_id", "recorded_at", "order_volume", "baseline_volume",
        F.round(drop, 1).try_cast("decimal(5,2)").alias("drop_percentage"),
        (lhs * F.signum(F.col("baseline_volume")) >= 0).alias("is_anomaly"),
        "created_at",
    )
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("id", "zone_id", "recorded_at", "reason", "created_at")
    return readings, quarantine


def zone_latest_volume(volumes: DataFrame, zones: DataFrame, t: Column) -> DataFrame:
    """Newest valid volume reading per known zone.

    Resent copies are identical, so the newest-row aggregate needs no
    de-duplication shuffle.
    """
    rd = visible_by(volumes, t).join(small(zones.select(F.col("id").alias("zone_id"))), "zone_id", "left_semi")
    ok, _ = normalize_volume(rd)
    best = latest_per_key(
        ok, ["zone_id"], ["recorded_at", "id"], ["order_volume", "baseline_volume", "drop_percentage", "is_anomaly"]
    )
    return best.select(
        "zone_id", F.col("id").alias("reading_id"), "recorded_at", "order_volume", "baseline_volume",
        "drop_percentage", "is_anomaly",
    )


def classify_trigger(rain: Column, drop: Column, rain_from: Column | int = rules.RAIN_TRIGGER_MM,
                     drop_from: Column | int = rules.DROP_TRIGGER_PCT) -> tuple[Column, Column]:
    """(trigger_type, payout_ratio) from rain and drop, which trigger from their thresholds on; NULL never hits."""
    rain_hit = F.coalesce(rain >= rain_from, F.lit(False))
    drop_hit = F.coalesce(drop >= drop_from, F.lit(False))
    kind = (
        F.when(rain_hit & drop_hit, "combined")
        .when(rain_hit, "rainfall")
        .when(drop_hit, "volume_drop")
        .otherwise("none")
    )
    ratio = F.when(rain_hit & drop_hit, dec(rules.PAYOUT_RATIO["combined"], 3, 2))
    ratio = ratio.when(rain_hit, dec(rules.PAYOUT_RATIO["rainfall"], 3, 2))
    ratio = ratio.when(drop_hit, dec(rules.PAYOUT_RATIO["volume_drop"], 3, 2)).otherwise(dec("0.00", 3, 2))
    return kind, ratio


def trigger_status(zones: DataFrame, latest_weather: DataFrame, latest_volume: DataFrame) -> DataFrame:
    """Every zone with its trigger type and payout ratio."""
    z = zones.select(F.col("id").alias("zone_id"), "is_active")
    w = latest_weather.select("zone_id", "rainfall_mm", F.col("reading_id").alias("weather_reading_id"))
    v = latest_volume.select("zone_id", "drop_percentage")
    out = z.join(w, "zone_id", "left").join(v, "zone_id", "left")
    kind, ratio = classify_trigger(F.col("rainfall_mm"), F.col("drop_percentage"))
    return out.select(
        "zone_id", "is_active", "rainfall_mm", "drop_percentage",
        kind.alias("trigger_type"), ratio.alias("payout_ratio"), "weather_reading_id",
    )


def weather_history(weather: DataFrame, t: Column, k: int = 48) -> DataFrame:
    """The k newest visible readings of every zone; the limit runs per partition before the shuffle."""
    w = Window.partitionBy("zone_id").orderBy(F.col("recorded_at").desc(), F.col("id").desc())
    return (
        visible_by(weather, t)
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select(F.col("id").alias("reading_id"), "zone_id", "position", "recorded_at", "rainfall_mm", "flood_alert")
    )


def zone_recent_weather(zones: DataFrame, weather: DataFrame, t: Column, k: int = 24) -> DataFrame:
    """Zone profile with its k newest readings nested, newest first; NULL when none."""
    top = weather_history(weather, t, k)
    nested = top.groupBy("zone_id").agg(
        F.sort_array(
            F.collect_list(F.struct("recorded_at", "reading_id", "rainfall_mm", "flood_alert")), asc=False
        ).alias("_r")
    )
    readings = F.transform(
        "_r",
        lambda x: F.struct(
            x["reading_id"].alias("reading_id"), x["recorded_at"].alias("recorded_at"),
            x["rainfall_mm"].alias("rainfall_mm"), x["flood_alert"].alias("flood_alert"),
        ),
    )
    z = zones.select(F.col("id").alias("zone_id"), "name", "flood_risk_score", "zone_multiplier")
    return z.join(nested, "zone_id", "left").select(
        "zone_id", "name", "flood_risk_score", "zone_multiplier", readings.alias("readings")
    )


def volume_trend(volumes: DataFrame, t: Column, hours: int = 24) -> DataFrame:
    """Hourly mean orders and mean one-place drop per zone over the window (t - hours, t]."""
    start = t - F.expr(f"INTERVAL {hours} HOURS")
    rd = volumes.filter((F.col("recorded_at") > start) & (F.col("recorded_at") <= t) & (F.col("created_at") <= t))
    ok, _ = normalize_volume(rd.dropDuplicates(["id"]))
    hourly = ok.groupBy("zone_id", F.date_trunc("hour", "recorded_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.sum("order_volume").alias("_sv"),
        F.sum("drop_percentage").alias("_sd"),
    )
    return hourly.select(
        "zone_id", "hour", "readings",
        (F.col("_sv") / F.col("readings")).cast("double").alias("avg_volume"),
        (F.col("_sd").cast("double") / F.col("readings")).alias("avg_drop"),
    )


def zone_conditions(zones: DataFrame, latest_weather: DataFrame) -> DataFrame:
    """Banner, rain status and risk band per zone."""
    z = zones.select(F.col("id").alias("zone_id"), "flood_risk_score")
    out = z.join(latest_weather.select("zone_id", "rainfall_mm", "flood_alert"), "zone_id", "left")
    rain = F.col("rainfall_mm")
    banner = F.when((rain >= 60) | F.coalesce(F.col("flood_alert"), F.lit(False)), "flood").when(
        (rain >= 30) & (rain < 60), "heavy"
    )
    status = F.when(rain >= 60, "trigger_active").when(rain >= 30, "high_rainfall").otherwise("normal")
    band = F.when(F.col("flood_risk_score") >= 8, "high").when(F.col("flood_risk_score") >= 6, "medium").otherwise("low")
    return out.select(
        "zone_id", "rainfall_mm", "flood_alert", banner.alias("banner"), status.alias("status"), band.alias("risk_band")
    )
