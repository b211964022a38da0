"""Declared constraints of the insurance tables, checked as one distributed job.

Each check yields (table_name, row_id, rule, column_name) rows; the checks are
unioned. Uniqueness counts values and joins the shared ones back, foreign keys
are anti joins, and nothing is collected. Keys of large tables are dealt into
as many tasks as the tables' size asks for, so that larger tables take more
tasks instead of more memory in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parasol.functions import rules
from parasol.functions.joins import tasks_for
from parasol.sources import ledger
from parasol.sources.tables import Tables

NOT_NULL = {
    "zones": ["name", "city", "flood_risk_score", "zone_multiplier"],
    "riders": ["full_name", "phone", "platform"],
    "policies": ["user_id", "zone_id", "policy_number", "status", "coverage_amount", "weekly_premium", "start_date",
                 "end_date"],
    "claims": ["claim_number", "policy_id", "user_id", "zone_id", "trigger_type", "claim_amount"],
    "payouts": ["payout_number", "claim_id", "user_id", "amount"],
}
UNIQUE = {
    "zones": ["name"], "riders": ["phone", "email"], "policies": ["policy_number"], "claims": ["claim_number"],
    "payouts": ["payout_number"],
}
# (child table, column, parent table)
FOREIGN = [
    ("riders", "zone_id", "zones"), ("policies", "zone_id", "zones"), ("claims", "zone_id", "zones"),
    ("policies", "user_id", "riders"), ("claims", "user_id", "riders"), ("payouts", "user_id", "riders"),
    ("claims", "policy_id", "policies"), ("premium_charges", "policy_id", "policies"), ("payouts", "claim_id", "claims"),
]
LENGTH = [("riders", "full_name", 200), ("riders", "phone", 15)]
STATUS = [
    ("policies", "status", rules.POLICY_STATUSES), ("claims", "status", rules.CLAIM_STATUSES),
    ("claims", "trigger_type", rules.TRIGGER_TYPES), ("payouts", "status", rules.PAYOUT_STATUSES),
    ("premium_charges", "payment_status", rules.PAYMENT_STATUSES),
]


def _out(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_checks(df: DataFrame, table: str) -> DataFrame | None:
    """All per-row rules of a table in one scan: an array of the failed (rule, column) pairs, exploded."""
    checks = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(table, [])]
    checks += [(F.length(c) > n, "length", c) for t, c, n in LENGTH if t == table]
    checks += [(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), "status", c) for t, c, allowed in STATUS if t == table]
    if not checks:
        return None
    failed = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in checks
    ]))
    return df.select("id", F.explode(failed).alias("_v")).select(
        F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"), "_v.rule", "_v.column_name")


def validate_tables(tb: Tables) -> DataFrame:
    tables = sorted(set(NOT_NULL) | set(UNIQUE) | {c for c, _, _ in FOREIGN} | {t for t, _, _ in LENGTH + STATUS})
    parts: list[DataFrame] = []
    for table in tables:
        rows = _row_checks(tb.table(table), table)
        if rows is not None:
            parts.append(rows)
    for table, cols in UNIQUE.items():
        df = tb.table(table)
        for c in cols:
            values = df.filter(F.col(c).isNotNull()).select(c)
            if (n := tasks_for(df)) > 1:
                values = values.repartition(n, c)
            shared = values.groupBy(c).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
            parts.append(_out(df.join(shared.select(c), c, "left_semi"), table, "unique", c))
    for child, col, parent in FOREIGN:
        rows, known = tb.table(child), tb.table(parent)
        keys, used = known.select(F.col("id").alias(col)), rows.filter(F.col(col).isNotNull()).select("id", col)
        if tasks_for(known) > 1:
            n = tasks_for(rows, known)
            keys, used = keys.repartition(n, col).hint("merge"), used.repartition(n, col)
        parts.append(_out(used.join(keys, col, "left_anti"), child, "foreign_key", col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_violations(violations: DataFrame, path: str) -> None:
    """A build of the violations table; readers of the builds see each table's newest check."""
    ledger.write_build(violations, path, ["table_name"])
