"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "parasol" / "plans"

TABLES = [
    "zones", "riders", "policies", "premium_charges", "weather_readings", "weather_feed", "volume_readings",
    "claims", "payouts", "hourly_covers", "claim_reviews", "risk_forecasts", "fraud_logs",
]


def sql_text(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    cols = df.columns
    left = rows_of_spark(df)
    right = rows_of_sql(duck(root), sql, cols)
    if left == right:
        return None
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:limit]
    only_r = [r for r in right if r not in ls][:limit]
    return f"spark {len(left)} rows, sql {len(right)} rows\n only spark: {only_l}\n only sql: {only_r}"
