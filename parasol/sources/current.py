"""The portfolio as its jobs have left it.

Jobs never change a table in place. New rows go to a ledger that has the
table's name, and rows that changed go to a new snapshot of the whole table,
both below one folder that the jobs share. :class:`CurrentTables` merges the
given tables, the ledgers and the newest snapshots by key, so that every job
and report sees what the earlier ones did, in whatever order they ran.
"""

from __future__ import annotations

import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parasol.functions.expressions import to_instant
from parasol.functions.joins import small
from parasol.session import ensure_utc, shared_dir
from parasol.sources import ledger
from parasol.sources.tables import Tables, schema

LEDGERS = {"riders", "policies", "premium_charges", "claims", "payouts", "hourly_covers", "fraud_logs", "weather_readings"}
SNAPSHOTS = {"claims": "claims_snapshots", "hourly_covers": "hourly_cover_snapshots", "riders": "rider_snapshots"}
# A row never changes its id or creation time. Joined on both, a filter on the time reaches every side's scan.
KEY = ["id", "created_at"]


def _over(newer: DataFrame | None, older: DataFrame) -> DataFrame:
    """Rows of ``newer``, and those of ``older`` whose key it lacks."""
    if newer is None:
        return older
    return older.join(newer.select(*KEY), KEY, "left_anti").unionByName(newer)


class CurrentTables(Tables):
    """Tables below ``root`` with all that jobs wrote below ``folder``; any job or report takes it as its tables."""

    def __init__(self, spark: SparkSession, root: str | Tables, folder: str):
        ensure_utc(spark)
        shared_dir(spark)  # what a job decides is checkpointed before the ledger that it was decided on grows
        self.base = root if isinstance(root, Tables) else Tables(spark, root)
        super().__init__(spark, self.base.root, self.base.fmt)
        self.folder = folder.rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _made(self, name: str) -> DataFrame | None:
        rows = ledger.read_ledger(self.spark, self.path_of(name)) if name in LEDGERS else None
        if rows is None:
            return None
        if name == "weather_readings":  # landed messages: known by their message id, stored when they were received
            rows = rows.withColumns({"id": F.abs(F.xxhash64("message_id")), "created_at": F.col("received_at"),
                                     "data_source": F.lit("provider_api")})
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in schema(name).fields])

    def made(self, name: str) -> DataFrame:
        """Only the rows that jobs added to the table, as they were added."""
        rows = self._made(name)
        return self.spark.createDataFrame([], schema(name)) if rows is None else rows

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name == "risk_forecasts":
            return self._forecasts()
        rows = _over(self._made(name), self.base.table(name))
        newest = ledger.latest_snapshot(self.spark, self.path_of(SNAPSHOTS[name])) if name in SNAPSHOTS else None
        return rows if newest is None else _over(newest.select(*rows.columns), rows)

    def _forecasts(self) -> DataFrame:
        """The given forecasts, replaced by the newest built one for every zone and date that has one."""
        built, given = ledger.read_ledger(self.spark, self.path_of("risk_forecasts")), self.base.table("risk_forecasts")
        if built is None:
            return given
        key = ["zone_id", "forecast_date"]
        rest = [c for c in given.columns if c not in key]
        newest = built.groupBy(*key).agg(F.max_by(F.struct(*rest), "created_at").alias("_row")).select(*key, "_row.*")
        return given.join(small(newest.select(*key)), key, "left_anti").unionByName(newest)

    def added_early(self, name: str, t, *times: str) -> DataFrame:
        """The current table, in which rows that jobs added after ``t`` count as added at ``t``.

        A run at an earlier instant than the last one must not sell or pay
        what a later one has sold or paid already.
        """
        mine = self.made(name).select("id", F.lit(True).alias("_mine"))
        rows = self.table(name).join(mine, "id", "left")
        return rows.withColumns({c: F.when(F.col("_mine"), F.least(F.col(c), t)).otherwise(F.col(c)) for c in times}).drop("_mine")

    def change(self, name: str, changes: DataFrame, t: datetime) -> DataFrame:
        """Write the table's next snapshot, with ``changes`` (whole rows, one for each id) merged in.

        Without changes the newest snapshot stays the newest. Returns the
        current table.
        """
        changes = changes.checkpoint()
        root = self.path_of(SNAPSHOTS[name])
        if not changes.isEmpty() or not ledger.complete_versions(self.spark, root):
            merged = ledger.merge_snapshot(self.table(name), changes, "id")
            ledger.write_snapshot(merged, root, to_instant(t).strftime("%Y%m%dT%H%M%S"))
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> CurrentTables:
        other = copy.copy(self)
        other._overrides = {**self._overrides, name: df}
        return other
