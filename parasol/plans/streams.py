"""Streaming jobs run to completion over the tables folder.

Each function reads the named tables as file streams with explicit schemas,
runs the stream with an available-now trigger under a fresh folder below the
shared checkpoint folder, signals end of input, and returns the final
result. The ``start_*`` functions in :mod:`parasol.streaming` run the same
streams continuously.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import micros
from parasol.operators.readings import normalize_volume
from parasol.plans.zones import _tables
from parasol.session import job_dir
from parasol.sources import ingest
from parasol.sources.ledger import read_ledger
from parasol.streaming import claims as claim_stream_mod
from parasol.streaming import feed, triggers, trust


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    # As a pattern the path may name one file or a folder of files; a stream takes no plain path of a file.
    return feed.landed_stream(spark, f"{root.rstrip('/')}/{name}.{{parquet}}", name, files_per_batch)


def weather_feed_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Provider messages landed continuously into readings, exactly once."""
    tb = _tables(spark, root)
    work = work or job_dir(spark, "weather-feed")
    q = feed.start_weather_feed(_stream(spark, root, "weather_feed"), tb.zones, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    landed = read_ledger(spark, f"{work}/out/weather_readings")
    if landed is None:  # no message gave a reading
        landed, _ = ingest.weather_feed_ingest(tb.weather_feed.limit(0), tb.zones)
    return landed.select(*ingest.READING_COLUMNS)


def _span(*times: DataFrame) -> tuple:
    """First and last of the instants in columns ``at``; (None, None) without any."""
    every = times[0]
    for more in times[1:]:
        every = every.unionByName(more)
    return tuple(None if v is None else datetime.fromtimestamp(v / 1_000_000, tz=timezone.utc)
                 for v in every.agg(F.min(micros("at")), F.max(micros("at"))).first())


def run_trigger_stream(spark: SparkSession, root: str, work: str, delay: timedelta = triggers.DELAY) -> DataFrame:
    """Run the trigger stream over all readings below ``root`` and end its input; all ticks."""
    tb = _tables(spark, root)
    sound, _ = normalize_volume(tb.volume_readings)
    first, last = _span(*(df.filter("zone_id is not null").select(F.col("recorded_at").alias("at"))
                          for df in (tb.weather_readings, sound)))
    if first is None:
        return spark.createDataFrame([], triggers.TICKS)
    for ended in (False, True):
        if ended:
            triggers.end_input(spark, work, last, delay)
        triggers.start_trigger_stream(_stream(spark, root, "weather_readings"), _stream(spark, root, "volume_readings"), tb.zones,
                                      work, first, delay).awaitTermination()
    return triggers.written_ticks(spark, work)


def trigger_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Trigger status of every active zone on every 30-minute tick of the readings' span."""
    return run_trigger_stream(spark, root, work or job_dir(spark, "trigger-stream")).select(*triggers.OUTPUT)


def claim_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Claims created from the trigger ticks, written exactly once."""
    tb = _tables(spark, root)
    work = work or job_dir(spark, "claim-stream")
    run_trigger_stream(spark, root, f"{work}/triggers")
    state = claim_stream_mod.ClaimStream(spark, f"{work}/ledger", tb.policies, tb.riders, tb.claims)
    q = claim_stream_mod.start_claim_stream(triggers.tick_stream(spark, f"{work}/triggers"), state, f"{work}/checkpoint")
    q.awaitTermination()
    return state.output()


def run_trust_stream(spark: SparkSession, root: str, work: str, delay: timedelta = trust.DELAY) -> DataFrame:
    """Run the trust stream over all claims below ``root`` and end its input; the riders' scores."""
    tb = _tables(spark, root)
    first, last = _span(tb.claims.select(F.col("created_at").alias("at")))
    if first is None:
        return spark.createDataFrame([], "user_id bigint, new_score int, trust_level string, events int")
    for ended in (False, True):
        if ended:
            trust.end_input(spark, work, last, delay)
        trust.start_trust_stream(_stream(spark, root, "claims"), tb.riders, tb.policies, work, first, delay).awaitTermination()
    return trust.final_scores(spark, work)


def trust_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Final trust score per rider from the claim stream and the Monday weekly events."""
    return run_trust_stream(spark, root, work or job_dir(spark, "trust-stream"))
