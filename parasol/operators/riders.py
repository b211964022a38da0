"""Rider accounts: registration in bulk, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.joins import small
from parasol.operators.claims import live_policies
from parasol.operators.components import connected_components


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def admit_riders(requests: DataFrame, zones: DataFrame, register: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide registration requests taken in (created_at, request_id) order.

    ``requests``: request_id, full_name, phone, email, platform, zone_id,
    upi_id, created_at. Refused with missing_field (name, phone or platform
    empty, or no zone), unknown_zone, or phone_taken (the phone belongs to an
    earlier admitted request or to a rider in ``register``). The first valid
    request per phone is found with a partial aggregate, so a phone shared by
    many requests never gathers them in one task. Returns (decisions, new
    rider rows); a rider's id follows from the phone, as requests of different
    batches may share their ids.
    """
    known = small(zones.select(F.col("id").alias("zone_id"), F.lit(True).alias("_known")))
    r = requests.join(known, "zone_id", "left")
    missing = _blank("full_name") | _blank("phone") | _blank("platform") | F.col("zone_id").isNull()
    r = r.withColumn("_bad", F.when(missing, "missing_field").when(F.col("_known").isNull(), "unknown_zone"))
    valid = r.filter(F.col("_bad").isNull())
    first = valid.groupBy("phone").agg(F.min(F.struct("created_at", "request_id")).alias("_f")).select(
        "phone", F.col("_f.request_id").alias("_first")
    )
    if register is not None:
        taken = register.select("phone").distinct().withColumn("_taken", F.lit(True))
        first = first.join(taken, "phone", "left")
    else:
        first = first.withColumn("_taken", F.lit(None).cast("boolean"))
    r = r.join(first, "phone", "left")
    reason = F.coalesce(
        F.col("_bad"),
        F.when(F.col("_taken") | (F.col("request_id") != F.col("_first")), F.lit("phone_taken")),
    )
    decided = r.withColumn("reason", reason).withColumn(
        "decision", F.when(F.col("reason").isNull(), "admitted").otherwise("refused")
    )
    decisions = decided.select("request_id", "phone", "decision", "reason")
    new = decided.filter(F.col("decision") == "admitted").select(
        F.abs(F.xxhash64("phone")).alias("id"), "full_name", "phone", F.when(F.col("email") != "", F.col("email")).alias("email"),
        "platform", "zone_id", F.when(F.col("upi_id") != "", F.col("upi_id")).alias("upi_id"),
        F.lit(True).alias("is_active"), F.lit(False).alias("is_verified"), "created_at",
    )
    return decisions, new


def linked_accounts(riders: DataFrame, policies: DataFrame, payouts: DataFrame, t: Column) -> DataFrame:
    """Riders who share a phone, an e-mail or a payment id with another one, directly or through others.

    Each rider is linked to the smallest rider id with the same contact, so a
    contact that very many riders share gives one link for each of them. The
    portfolio admin takes no part. Phones are compared by their last ten
    digits, the others without outer white space and case.
    """
    until = lambda df: df.filter(F.col("created_at") <= t)
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    people = until(riders).filter(~F.col("phone").eqNullSafe(rules.ADMIN_PHONE))
    contacts = F.array(F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10)), plain("email"), plain("upi_id"))
    held = people.select("id", F.posexplode(contacts).alias("kind", "contact")).filter(F.col("contact") != "")
    first = held.groupBy("kind", "contact").agg(F.min("id").alias("first"))
    groups = connected_components(held.join(first, ["kind", "contact"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    members = groups.select(F.col("node").alias("user_id"), F.col("root").alias("group_id"))
    live = live_policies(policies, t).groupBy("user_id").agg(F.count("*").alias("live"))
    paid = until(payouts).filter(F.col("status") == "completed").groupBy("user_id").agg(F.sum("amount").alias("paid"))
    sums = members.join(live, "user_id", "left").join(paid, "user_id", "left").groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("live"), F.lit(0)).alias("live_policies"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid_amount"))
    return members.join(sums, "group_id").select("user_id", "group_id", "accounts", "live_policies", "paid_amount")
