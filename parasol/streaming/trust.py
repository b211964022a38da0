"""Running rider trust scores from the claim stream and the Monday 06:00 weekly events.

Spark keeps one state per rider: the score, the covers that weekly rewards
need, and the claims that wait for the watermark. Timers release claims and
Mondays in time order, once no earlier claim can come any more, and each
released event moves the score. The history of changes is written by the file
sink, each change once, whatever the files the claims come in and after
restarts; a rider's last change holds the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from parasol.functions import rules
from parasol.functions.expressions import DAY_US, midnight, micros, to_instant, ts
from parasol.operators import trust
from parasol.sources import ledger
from parasol.streaming import keyed

WEEK_US = 7 * DAY_US
MONDAY_0600_US = 4 * DAY_US + DAY_US // 4  # 1970-01-05 was a Monday
DELAY = timedelta(days=3)
HISTORY = ("user_id bigint, number int, at timestamp, claim_id bigint, reason string, change int, old_score int, new_score int")

KNOWN = ("user_id bigint, created_at timestamp, "
         "known struct<score:int,monday:bigint,starts:array<bigint>,stops:array<bigint>,renewals:array<bigint>>")


def first_monday(us: int) -> int:
    """The first Monday 06:00 UTC from ``us`` on."""
    return MONDAY_0600_US - (MONDAY_0600_US - us) // WEEK_US * WEEK_US


def weekly_inputs(riders: DataFrame, policies: DataFrame, start_us: int) -> DataFrame:
    """Per rider the starting score and, in microseconds, when active covers start and stop and when cover renews."""
    from_to = F.when(F.col("status") == "active", F.struct(
        micros("created_at").alias("start"), micros(midnight(F.date_add("end_date", 1))).alias("stop")))
    renewed = F.when(F.col("auto_renew"), micros(midnight(F.col("start_date"))) + DAY_US // 4)
    held = policies.groupBy("user_id").agg(F.collect_set(from_to).alias("covers"), F.collect_set(renewed).alias("renewals"))
    none = F.array().cast("array<bigint>")
    return trust.start_scores(riders).join(held, "user_id", "left").select(
        "user_id", F.col("start").cast("int").alias("score"), F.lit(first_monday(start_us)).alias("monday"),
        *[F.coalesce(c, none).alias(n) for c, n in (("covers.start", "starts"), ("covers.stop", "stops"), ("renewals", "renewals"))])


def known_riders(riders: DataFrame, policies: DataFrame, folder: str, start: datetime) -> DataFrame:
    """A stream of one row per rider, for the first batch: what is known of the rider at ``start``.

    Spark hands a stream's rows to Python thousands at a time, but initial
    state in a batch of its own for each key. A write that was stopped is
    never read; the next start writes the riders again.
    """
    spark = riders.sparkSession
    if not ledger.complete_versions(spark, folder):
        inputs = weekly_inputs(riders, policies, int(to_instant(start).timestamp() * 1_000_000))
        ledger.write_snapshot(inputs.select("user_id", ts(start).alias("created_at"), F.struct(
            "score", "monday", "starts", "stops", "renewals").alias("known")), folder, "start")
    return spark.readStream.schema(KNOWN).parquet(f"{folder}/{ledger.complete_versions(spark, folder)[0]}")


class RiderTrust(StatefulProcessor):
    """Score of one rider. ``waiting`` holds claims not released yet; those without a change still end a claim-free week.

    Every call to the state store is a message to another process and costs
    more than the rules. A rider therefore has one value, which also holds the
    covers that can still earn a reward, and one timer, at ``wake`` (-1: none).
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.rider = handle.getValueState(
            "rider", "score int, number int, monday long, last long, "
            "waiting array<struct<at:long,id:long,change:int,reason:string>>, covers array<struct<start:long,stop:long>>, renewals array<long>, wake long")

    def _put(self, score: int, number: int, monday: int, last: int, waiting: list, covers: list, renewals: list,
             wake: int = -1) -> None:
        """Store the rider, and a timer for the next claim or, while weekly rewards may come, for the next Monday."""
        covers, renewals = [tuple(c) for c in covers if c[1] > monday], [r for r in renewals if r >= monday]
        due = [w[0] for w in waiting[:1]] + [monday] * bool(covers or renewals)
        at = min(due) // 1000 + 1 if due else -1
        if at != wake:
            if wake >= 0:
                self.handle.deleteTimer(wake)
            self.handle.registerTimer(at)
        self.rider.update((score, number, monday, last, waiting, covers, renewals, at))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known, claims = None, []
        for r in rows:
            if r.known is None:
                claims.append((r.at, r.claim_id, r.change, r.reason))
            else:
                known = r.known
        if known is not None:
            held = known["score"], 0, known["monday"], -1, [], list(zip(known["starts"], known["stops"])), known["renewals"], -1
        else:
            held = self.rider.get()
        if held:
            *rest, waiting, covers, renewals, wake = held
            self._put(*rest, sorted([*(tuple(w) for w in waiting), *claims], key=lambda w: w[:2]), covers, renewals, wake)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        score, number, monday, last, waiting, covers, renewals, _ = self.rider.get()
        waiting = [tuple(w) for w in waiting]
        given = 0
        while True:
            claim = waiting[given] if given < len(waiting) and waiting[given][0] < passed else None
            if monday < passed and (claim is None or monday <= claim[0]):
                at_monday = claim is not None and claim[0] == monday
                free = last <= monday - WEEK_US and not at_monday and any(c[0] <= monday < c[1] for c in covers)
                events = [(5, "claim_free_week", None)] * free + [(10, "policy_renewed", None)] * (monday in renewals)
                at, monday = monday, monday + WEEK_US
            elif claim is not None:
                at, last, given = claim[0], claim[0], given + 1
                events = [(claim[2], claim[3], claim[1])] if claim[2] is not None else []
            else:
                break
            for change, reason, claim_id in events:
                old, score, number = score, min(100, max(0, score + change)), number + 1
                yield Row(user_id=key[0], number=number, at=at, claim_id=claim_id, reason=reason, change=change,
                          old_score=old, new_score=score)
        self._put(score, number, monday, last, waiting[given:], covers, renewals)

    def close(self) -> None:
        pass


def start_trust_stream(claims: DataFrame, riders: DataFrame, policies: DataFrame, work: str, start: datetime,
                       delay: timedelta = DELAY, available_now: bool = True):
    """Start the stream, with its checkpoint and history below ``work``; weekly events count from ``start`` on."""
    keyed.use_state_store(claims.sparkSession)
    change = trust.claim_change()
    events = claims.select("user_id", "created_at", micros("created_at").alias("at"), F.col("id").alias("claim_id"),
                           change["change"].alias("change"), change["reason"].alias("reason"))
    events = events.unionByName(known_riders(riders, policies, f"{work}/riders", start), allowMissingColumns=True)
    history = keyed.with_end(events, "created_at", f"{work}/end", delay).groupBy("user_id").transformWithState(
        RiderTrust(), HISTORY.replace("at timestamp", "at bigint"), "append", "EventTime")
    writer = history.withColumn("at", F.timestamp_micros("at")).writeStream.format("parquet").option("path", f"{work}/history").option(
        "checkpointLocation", f"{work}/checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def end_input(spark: SparkSession, work: str, last: datetime, delay: timedelta = DELAY) -> None:
    """State that all claims up to ``last`` have come; the next run of the stream releases them and the Mondays before."""
    at = to_instant(last)
    keyed.end_input(spark, "created_at", f"{work}/end", at.replace(microsecond=at.microsecond // 1000 * 1000) + timedelta(
        milliseconds=1), delay)


def final_scores(spark: SparkSession, work: str) -> DataFrame:
    """Score, tier and number of events of every rider with an event."""
    history = spark.read.schema(HISTORY).parquet(f"{work}/history")
    last = history.groupBy("user_id").agg(F.max(F.struct("number", "new_score")).alias("last"))
    return last.select("user_id", "last.new_score", F.lower(trust.tier_of(F.col("last.new_score"))).alias("trust_level"),
                       F.col("last.number").alias("events"))
