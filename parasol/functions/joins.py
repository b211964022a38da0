"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Stored bytes of a table whose keys one task sorts or counts: some 200,000 rows.
BYTES_PER_TASK = 8 * 1024 * 1024
MOST_TASKS = 10_000


def small(df: DataFrame, per: DataFrame | None = None, times: int = 1, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast when its size is known to stay within ``limit``.

    The size is the optimizer's estimate for ``df``, or ``times`` that of the
    table ``per``, of which ``df`` has at most ``times`` rows for each row: the
    newest reading of each zone is as small as the zones, however long the
    readings it comes from. Beyond the limit no hint is given and the join is
    planned as usual.
    """
    return F.broadcast(df) if size(df if per is None else per) * times <= limit else df


def size(df: DataFrame) -> int:
    """The optimizer's estimate of the bytes of ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tasks_for(*tables: DataFrame) -> int:
    """Into how many tasks to deal the keys of ``tables``, so that a task's memory stays the same as they grow."""
    return min(sum(map(size, tables)) // BYTES_PER_TASK + 1, MOST_TASKS)
