"""What the streams with keyed state share: Spark's state store for them, and an end for inputs that end."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.session import ensure_utc

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession) -> None:
    """Timers and initial state need the RocksDB store; queries that run already keep theirs."""
    ensure_utc(spark)
    spark.conf.set(STORE, ROCKSDB)


def with_end(events: DataFrame, time: str, folder: str, delay: timedelta) -> DataFrame:
    """``events`` with a watermark on ``time``, which :func:`end_input` can move past the last event.

    Each input gets a watermark of its own, and Spark goes by the slowest.
    """
    spark = events.sparkSession
    spark.createDataFrame([], f"`{time}` timestamp").write.mode("ignore").parquet(folder)
    ends = spark.readStream.schema(f"`{time}` timestamp").parquet(folder)
    return events.unionByName(ends, allowMissingColumns=True).withWatermark(time, f"{int(delay.total_seconds())} seconds")


def end_input(spark: SparkSession, time: str, folder: str, last: datetime, delay: timedelta) -> None:
    """State that nothing up to ``last`` is still to come. The next run gives out all that is due by then."""
    due = F.lit(last) + F.make_dt_interval(secs=F.lit(delay.total_seconds()))
    spark.range(1).select(due.alias(time)).write.mode("append").parquet(folder)
