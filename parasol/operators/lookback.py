"""Look-back aggregates over each rider's earlier rows, split by time bucket.

For every target row, aggregates run over the same rider's rows that come
strictly earlier in ``(time, tie)`` order and lie within ``length`` before it.
A plain window partitioned by rider would put a very active rider into one
task. Instead rows are partitioned by ``(rider, bucket)``; by default the
bucket is as wide as the longest look-back and every row is copied once into
the next bucket as context, so each task holds at most two buckets of one
rider.
Rows at the same instant are ordered by ``tie`` in a second window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parasol.functions.expressions import micros


@dataclass(frozen=True)
class Spec:
    """One look-back aggregate: ``kind`` is count, sum or min of ``value`` where ``when`` holds."""

    name: str
    length_us: int
    kind: str = "count"
    value: str | None = None
    when: str | None = None
    same: Sequence[str] = field(default_factory=tuple)


def _agg(spec: Spec) -> Column:
    cond = F.col(spec.when) if spec.when else F.lit(True)
    if spec.kind == "count":
        return F.sum(F.when(cond, 1).otherwise(0))
    val = F.when(cond, F.col(spec.value))
    return F.sum(val) if spec.kind == "sum" else F.min(val)


def lookback(
    rows: DataFrame,
    user: str,
    time: str,
    tie: str,
    specs: Sequence[Spec],
    target: str | None = None,
    bucket_us: int | None = None,
) -> DataFrame:
    """Add one column per spec to the target rows (all rows, or those where ``target`` is true).

    ``bucket_us`` defaults to the longest look-back (one context copy per
    row). A narrower bucket splits a very active rider further at the cost of
    ``ceil(longest / bucket)`` context copies per row.
    """
    width = max(s.length_us for s in specs)
    bucket = bucket_us or width
    copies = -(-width // bucket)
    base = rows.withColumn("_us", micros(F.col(time))).withColumn("_b0", F.floor(F.col("_us") / bucket))
    spread = base.withColumn("_b", F.explode(F.sequence(F.col("_b0"), F.col("_b0") + copies))).withColumn(
        "_own", F.col("_b") == F.col("_b0")
    )
    spread = spread.repartition(user, "_b")
    for s in specs:
        part = [user, "_b", *s.same]
        earlier = Window.partitionBy(*part).orderBy("_us").rangeBetween(-(s.length_us - 1), -1)
        instant = Window.partitionBy(*part, "_us").orderBy(tie).rowsBetween(Window.unboundedPreceding, -1)
        a = _agg(s).over(earlier)
        b = _agg(s).over(instant)
        if s.kind == "count":
            combined = F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        elif s.kind == "sum":
            combined = F.when(a.isNull() & b.isNull(), None).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        else:
            combined = F.least(a, b)
        spread = spread.withColumn(s.name, combined)
    keep = F.col("_own") if target is None else F.col("_own") & F.col(target)
    return spread.filter(keep).drop("_us", "_b0", "_b", "_own")
