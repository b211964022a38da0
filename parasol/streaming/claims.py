"""Claims, fraud logs and payouts from the stream of zone trigger ticks.

Each micro-batch holds whole ticks: the trigger stream commits all zones of a
tick at once, and this stream takes all that is committed. The batch's firing ticks are swept in order with the
replay operator, whose stored history is the table's claims plus everything
this stream has written before, so suppression and rule scores run across
batches. Claims, fraud logs and payouts are appended under deterministic keys
(policy, type and tick), skipping keys already present: a retried batch or a
restart from the checkpoint writes nothing twice and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import doc_number
from parasol.operators import claims as ops
from parasol.operators.replay import claims_from_firing
from parasol.sources import ledger
from parasol.session import shared_dir
from parasol.sources.tables import schema


def append_claims(new: DataFrame, riders: DataFrame, folder: str, pay: bool = True) -> DataFrame:
    """Append new scored claims, with numbers, to the claims ledger, and their checks to the fraud log; returns claims added.

    With ``pay`` approved claims are paid at their own time, else they stay approved.
    """
    at_once = (F.col("status") == "approved") & F.lit(pay)
    rows = new.select(
        F.abs(F.xxhash64("claim_number")).alias("id"), "claim_number", "policy_id", "user_id", "zone_id",
        "trigger_type", "claim_amount", F.when(at_once, F.lit("paid")).otherwise(F.col("status")).alias("status"),
        "fraud_score", ops.fraud_flag_structs(new).alias("fraud_flags"), F.lit(True).alias("auto_generated"),
        F.when(at_once, F.col("created_at")).alias("approved_at"), "created_at", F.col("created_at").alias("updated_at"),
    )
    day = F.to_date(F.col("created_at")).alias("created_date")
    # Logs come first: as long as the claims aren't there, a rerun derives both again.
    logs = ops.fraud_log_rows(new, F.col("created_at"))
    ledger.append_ledger(logs.withColumn("created_date", day), f"{folder}/fraud_logs", "claim_number",
                         ["created_date"], key_in_partition=True)
    added = ledger.append_ledger(rows.withColumn("created_date", day), f"{folder}/claims", "claim_number",
                                 ["created_date"], key_in_partition=True)
    if pay:
        paid = rows.filter(F.col("approved_at").isNotNull()).select(
            F.col("id").alias("claim_id"), "user_id", F.col("claim_amount").alias("amount"), "created_at"
        ).join(riders.select(F.col("id").alias("user_id"), "upi_id"), "user_id", "left")
        number = doc_number("PAY", F.col("created_at"), F.col("claim_id"))
        settled = paid.withColumns({"payout_number": number, "payment_method": F.lit("upi"), "status": F.lit("completed"),
                                    "initiated_at": F.col("created_at")})
        ledger.append_ledger(ops.payout_rows(settled, F.col("created_at")).withColumn("created_date", day), f"{folder}/payouts",
                             "payout_number", ["created_date"], key_in_partition=True)
    return added


class ClaimStream:
    def __init__(self, spark: SparkSession, ledger_dir: str, policies: DataFrame, riders: DataFrame, claims: DataFrame):
        self.spark, self.dir = spark, ledger_dir.rstrip("/")
        self.policies, self.riders, self.claims = policies, riders, claims

    def written(self) -> DataFrame:
        old = ledger.read_ledger(self.spark, f"{self.dir}/claims")
        if old is None:
            return self.spark.createDataFrame([], schema("claims"))
        have = set(old.columns)
        return old.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schema("claims").fields])

    def on_batch(self, batch: DataFrame, epoch: int) -> None:
        fire = batch.filter(F.col("trigger_type") != "none").select("zone_id", "tick", "trigger_type", "payout_ratio")
        span = fire.agg(F.min("tick"), F.max("tick")).first()
        if span[0] is None:
            return
        # A retried batch must not read its own earlier output as history: ledger rows from this batch's
        # ticks on are left out, the same claims are derived again, and the keyed appends skip what exists.
        stored = self.claims.unionByName(self.written().filter(F.col("created_at") < F.lit(span[0])))
        number = doc_number("CLM", F.col("created_at"), F.col("policy_id"), F.col("trigger_type"), F.col("created_at"))
        shared_dir(self.spark)
        # Written down before the ledger that they are derived from grows.
        new = claims_from_firing(fire, self.policies, self.riders, stored, span[0], span[1]).withColumn(
            "claim_number", number).checkpoint(eager=True)
        append_claims(new, self.riders, self.dir)

    def output(self) -> DataFrame:
        """Final claims as the sweep created them (paid claims show as approved at creation)."""
        c = self.written()
        return c.select(
            "policy_id", "created_at", "user_id", "zone_id", "trigger_type", "claim_amount", "fraud_score",
            F.when(F.col("approved_at").isNotNull(), F.lit("approved")).otherwise(F.col("status")).alias("status"),
        )


def start_claim_stream(ticks: DataFrame, state: ClaimStream, checkpoint: str, available_now: bool = True):
    writer = ticks.writeStream.foreachBatch(state.on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
