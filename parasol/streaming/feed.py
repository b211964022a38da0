"""Continuous landing of provider weather messages.

Each micro-batch keeps the first delivery of every message id, normalises it,
and appends readings and quarantine rows whose message id neither sink holds
yet, so a batch retried after a failure, or replayed after a restart from the
checkpoint, writes nothing twice. Copies of a message land within a promised
time of each other. Ids that landed longer before the batch aren't read, so
the work for a batch doesn't grow with the history. Late observations are
written whatever their delay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import micros
from parasol.sources import ingest
from parasol.sources.tables import schema


def landed_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of landed Parquet files of table ``name`` with its explicit schema."""
    reader = spark.readStream.schema(schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_weather_feed(feed: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       copies_within: timedelta = timedelta(hours=2)):
    """Start the landing stream; returns the running query."""

    def land(batch: DataFrame, epoch: int) -> None:
        first = batch.agg(F.min(micros("received_at"))).first()[0]
        if first is None:
            return
        since = F.timestamp_micros(F.lit(first - int(copies_within.total_seconds() * 1_000_000)))
        readings, quarantine = ingest.weather_feed_ingest(batch, zones)
        ingest.write_weather(readings, quarantine, out_dir, among=F.col("received_at") >= since)

    writer = feed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
