"""Column expressions shared by the jobs: time literals, exact money, document numbers."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def to_instant(t: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO string."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def ts(t: datetime | str) -> Column:
    """A timestamp literal for the instant ``t``."""
    return F.lit(to_instant(t))


def day_of(t: datetime | str) -> Column:
    """The UTC date of ``t`` as a date literal."""
    return F.lit(to_instant(t).date())


def date_lit(d: date | str) -> Column:
    return F.lit(date.fromisoformat(d) if isinstance(d, str) else d)


def micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def dec(value: str | int | float, precision: int, scale: int) -> Column:
    """An exact decimal literal."""
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def money(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """Round half up on the exact decimal value, then fix the type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    diff = micros(end) - micros(start)
    return F.when(diff >= 0, F.floor(diff / DAY_US)).otherwise(-F.floor(-diff / DAY_US)).cast("long")


def midnight(d: Column) -> Column:
    """Midnight UTC at the start of date ``d``."""
    return F.to_timestamp(d)


def doc_number(prefix: str, when: Column, *keys: Column) -> Column:
    """``<prefix>-<year>-<hash>``: the full MD5 of the natural key, so reruns give the same number."""
    key = F.concat_ws("|", *[k.cast("string") for k in keys])
    return F.concat_ws("-", F.lit(prefix), F.year(when).cast("string"), F.upper(F.md5(key)))


def null_safe_false(col: Column) -> Column:
    """NULL is not true."""
    return F.coalesce(col, F.lit(False))
