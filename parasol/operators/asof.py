"""Point-in-time operators: newest row per key, and the as-of join.

A reading is *visible* at time ``c`` when it was both recorded and stored by
``c``. The reading *in force* at ``c`` is the visible one with the largest
``(recorded_at, id)``.

The as-of join never shuffles all facts of one key into one task. Facts and
readings are unioned and partitioned by ``(key, day)``; a running maximum
inside the day is combined with a seed, the best reading visible before the
day, which is computed on the small per-key daily summary. So a zone holding a
large share of the claims is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions.expressions import DAY_US, micros


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    ``max`` of a struct is a partial aggregate, so each map task ships at most
    one row per key to the shuffle, whatever the skew.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in values]))
    out = df.groupBy(*keys).agg(packed.alias("_best"))
    return out.select(
        *keys,
        *[F.col(f"_best.{c}").alias(c) for c in order],
        *[F.col(f"_best.v_{c}").alias(c) for c in values if c not in order],
    )


def visible_by(df: DataFrame, t_col: Column, recorded: str = "recorded_at", stored: str = "created_at") -> DataFrame:
    return df.filter((F.col(recorded) <= t_col) & (F.col(stored) <= t_col))


def asof_join(
    facts: DataFrame,
    readings: DataFrame,
    key: str,
    fact_time: str,
    reading_cols: Sequence[str],
    recorded: str = "recorded_at",
    stored: str | None = "created_at",
    reading_id: str = "id",
    prefix: str = "r_",
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Attach to every fact the reading of its key in force at ``fact_time``.

    Output: all fact columns plus ``prefix + c`` for ``recorded``, ``reading_id``
    and each of ``reading_cols``; NULL when no reading is visible.
    """
    fact_cols = facts.columns
    vis = F.greatest(F.col(recorded), F.col(stored)) if stored else F.col(recorded)
    fields = [recorded, reading_id] + [c for c in reading_cols if c not in (recorded, reading_id)]
    payload = F.struct(*[F.col(c).alias(c) for c in fields])
    rd = readings.filter(F.col(key).isNotNull() & F.col(recorded).isNotNull()).select(
        F.col(key).alias("_k"), micros(vis).alias("_us"), F.lit(0).alias("_kind"), payload.alias("_p")
    )
    rd = rd.withColumn("_b", F.floor(F.col("_us") / bucket_us))
    fc = facts.select(
        F.col(key).alias("_k"), micros(F.col(fact_time)).alias("_us"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_f"),
    ).withColumn("_b", F.floor(F.col("_us") / bucket_us))

    # Seed: best reading visible in an earlier bucket of the same key (small table: keys x buckets).
    daily = rd.groupBy("_k", "_b").agg(F.max("_p").alias("_p"), F.lit(1).alias("_kind"))
    wanted = fc.select("_k", "_b").distinct().withColumn("_p", F.lit(None).cast(daily.schema["_p"].dataType)).withColumn("_kind", F.lit(0))
    seq = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seeds = (
        wanted.unionByName(daily)
        .withColumn("_seed", F.max("_p").over(seq))
        .filter(F.col("_kind") == 0)
        .select("_k", "_b", "_seed")
    )

    both = rd.unionByName(fc, allowMissingColumns=True)
    run = Window.partitionBy("_k", "_b").orderBy("_us", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (
        both.withColumn("_run", F.max("_p").over(run))
        .filter(F.col("_kind") == 1)
        .join(seeds, ["_k", "_b"], "left")
        .withColumn("_p", F.greatest("_run", "_seed"))
    )
    return hit.select(
        *[F.col(f"_f.{c}").alias(c) for c in fact_cols],
        *[F.col(f"_p.{c}").alias(prefix + c) for c in fields],
    )


def asof_count(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    fact_time: str,
    event_time: str,
    out: str,
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Attach to every fact the number of events of its key with ``event_time <= fact_time``.

    Same layout as :func:`asof_join`: a running count inside ``(key, bucket)``
    plus the cumulative count of earlier buckets.
    """
    fact_cols = facts.columns
    ev = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_k"), micros(F.col(event_time)).alias("_us"), F.lit(0).alias("_kind"),
    ).withColumn("_b", F.floor(F.col("_us") / bucket_us))
    fc = facts.select(
        F.col(key).alias("_k"), micros(F.col(fact_time)).alias("_us"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_f"),
    ).withColumn("_b", F.floor(F.col("_us") / bucket_us))

    daily = ev.groupBy("_k", "_b").agg(F.count("*").alias("_n"), F.lit(1).alias("_kind"))
    wanted = fc.select("_k", "_b").distinct().withColumn("_n", F.lit(0).cast("long")).withColumn("_kind", F.lit(0))
    seq = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seeds = (
        wanted.unionByName(daily)
        .withColumn("_seed", F.sum("_n").over(seq))
        .filter(F.col("_kind") == 0)
        .select("_k", "_b", "_seed")
    )
    both = ev.unionByName(fc, allowMissingColumns=True)
    run = Window.partitionBy("_k", "_b").orderBy("_us", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (
        both.withColumn("_run", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(run))
        .filter(F.col("_kind") == 1)
        .join(seeds, ["_k", "_b"], "left")
    )
    return hit.select(
        *[F.col(f"_f.{c}").alias(c) for c in fact_cols],
        (F.coalesce(F.col("_seed"), F.lit(0)) + F.col("_run")).alias(out),
    )
