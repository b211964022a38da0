"""Trigger status on every 30-minute event-time tick, from the weather and volume streams.

Spark keeps one state per active zone: the next tick, and of the readings that
ticks still to come may need only the newest for each tick. A timer on the
next tick fires once the watermark (the slower input's newest reading less
the delay allowance) has passed it and gives out all ticks that are due, so
zones without readings have their ticks too, and all zones give out a tick in
the same batch. The file sink commits each batch as a whole: readers see all
zones of a tick or none, and a restart neither repeats nor skips one.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from parasol.functions.expressions import micros, to_instant
from parasol.operators.readings import classify_trigger, normalize_volume
from parasol.streaming import keyed

TICK_US = 30 * 60 * 1_000_000
DELAY = timedelta(days=3)
OUTPUT = ["zone_id", "tick", "rainfall_mm", "drop_percentage", "trigger_type", "payout_ratio"]
TICKS = ("zone_id bigint, tick timestamp, rainfall_mm decimal(6,2), drop_percentage decimal(5,2), trigger_type string, "
         "payout_ratio decimal(3,2)")


def _readings(rows: DataFrame, kind: str, value: str) -> DataFrame:
    """Readings in whole microseconds and hundredths, as the state keeps them."""
    return rows.filter(F.col("zone_id").isNotNull() & F.col("recorded_at").isNotNull()).select(
        F.lit(kind).alias("kind"), "zone_id", "recorded_at", micros("recorded_at").alias("at"), "id",
        (F.col(value).cast("decimal(10,2)") * 100).cast("long").alias("hundredths"))


class ZoneTicks(StatefulProcessor):
    """The ticks of one zone. ``held``: the newest reading of each kind for each tick from the last one given out on."""

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "zone", "next long, held array<struct<kind:string,tick:long,at:long,id:long,hundredths:long>>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update((initialState.first, []))
        self.handle.registerTimer(initialState.first // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if self.state.exists():  # zones that aren't active have none
            first, held = self.state.get()
            newest = {(h[0], h[1]): tuple(h[2:]) for h in held}
            for r in rows:
                slot = (r.kind, max(-(-r.at // TICK_US) * TICK_US, first - TICK_US))
                newest[slot] = max(newest.get(slot, (-1, -1, None)), (r.at, r.id, r.hundredths), key=lambda x: x[:2])
            self.state.update((first, [(*k, *v) for k, v in newest.items()]))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        tick, held = self.state.get()
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        coming = sorted((tuple(h) for h in held), key=lambda h: h[1:4], reverse=True)
        now: dict[str, tuple] = {}
        while tick <= passed:
            while coming and coming[-1][1] <= tick:
                reading = coming.pop()
                if reading[0] not in now or now[reading[0]][2:4] <= reading[2:4]:
                    now[reading[0]] = reading
            yield Row(zone_id=key[0], at=tick, rain=now["rain"][4] if "rain" in now else None,
                      drop=now["drop"][4] if "drop" in now else None)
            tick += TICK_US
        self.state.update((tick, [*now.values(), *coming]))
        self.handle.registerTimer(tick // 1000)

    def close(self) -> None:
        pass


def start_trigger_stream(weather: DataFrame, volumes: DataFrame, zones: DataFrame, work: str, start: datetime,
                         delay: timedelta = DELAY, available_now: bool = True):
    """Start the stream, with its checkpoint and output below ``work``; ticks begin at the first one from ``start`` on."""
    spark = weather.sparkSession
    keyed.use_state_store(spark)
    orders, _ = normalize_volume(volumes)
    inputs = [keyed.with_end(_readings(rows, kind, value), "recorded_at", f"{work}/end", delay)
              for rows, kind, value in ((weather, "rain", "rainfall_mm"), (orders, "drop", "drop_percentage"))]
    first = -(-int(to_instant(start).timestamp() * 1_000_000) // TICK_US) * TICK_US
    active = zones.filter("is_active").select(F.col("id").alias("zone_id"), F.lit(first).alias("first"))
    ticks = inputs[0].unionByName(inputs[1]).groupBy("zone_id").transformWithState(
        ZoneTicks(), "zone_id long, at long, rain long, drop long", "append", "EventTime", active.groupBy("zone_id"))
    measures = ticks.select(
        "zone_id", F.timestamp_micros("at").alias("tick"), (F.col("rain") / F.lit(100)).cast("decimal(6,2)").alias("rainfall_mm"),
        (F.col("drop") / F.lit(100)).cast("decimal(5,2)").alias("drop_percentage"))
    kind, ratio = classify_trigger(F.col("rainfall_mm"), F.col("drop_percentage"))
    writer = measures.withColumns({"trigger_type": kind, "payout_ratio": ratio}).select(*OUTPUT).writeStream.format("parquet").option(
        "path", f"{work}/ticks").option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def end_input(spark: SparkSession, work: str, last: datetime, delay: timedelta = DELAY) -> None:
    """State that all readings up to ``last`` have come; the next run of the stream gives out the ticks up to then."""
    tick = int(to_instant(last).timestamp() * 1_000_000) // TICK_US * TICK_US
    keyed.end_input(spark, "recorded_at", f"{work}/end", to_instant(datetime.fromisoformat("1970-01-01")) + timedelta(
        microseconds=tick + 1000), delay)


def written_ticks(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(TICKS).parquet(f"{work}/ticks")


def tick_stream(spark: SparkSession, work: str) -> DataFrame:
    """The ticks as a stream of their own. It takes whole batches of the trigger stream, and so whole ticks."""
    return spark.readStream.schema(TICKS).parquet(f"{work}/ticks")
