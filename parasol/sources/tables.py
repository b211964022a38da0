"""Typed scans of the insurance tables.

Every table is read with an explicit schema, so a scan never infers types and
column pruning and filter pushdown reach the Parquet reader. ``Tables`` opens
``<root>/<name>.parquet`` lazily; each attribute is a fresh DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parasol.functions.expressions import ts

FLAG = "array<struct<type:string,score:double,detail:string>>"

SCHEMAS: dict[str, str] = {
    "zones": (
        "id bigint, name string, city string, flood_risk_score decimal(4,2), zone_multiplier decimal(4,3), "
        "latitude decimal(9,6), longitude decimal(9,6), is_active boolean, created_at timestamp"
    ),
    "riders": (
        "id bigint, full_name string, phone string, email string, platform string, zone_id bigint, "
        "upi_id string, is_active boolean, is_verified boolean, risk_score decimal(4,2), trust_score int, "
        "trust_level string, claim_free_weeks int, total_income_recovered decimal(10,2), "
        "total_income_lost decimal(10,2), created_at timestamp, updated_at timestamp, "
        "trust_updated_at timestamp"
    ),
    "policies": (
        "id bigint, user_id bigint, zone_id bigint, policy_number string, status string, "
        "coverage_amount decimal(10,2), weekly_premium decimal(8,2), start_date date, end_date date, "
        "auto_renew boolean, total_paid decimal(10,2), claims_count int, created_at timestamp, "
        "updated_at timestamp"
    ),
    "premium_charges": (
        "id bigint, policy_id bigint, user_id bigint, week_start date, week_end date, base_rate decimal(8,2), "
        "flood_risk_score decimal(4,2), zone_multiplier decimal(4,3), safety_discount decimal(8,2), "
        "final_premium decimal(8,2), payment_status string, payment_id string, paid_at timestamp, "
        "created_at timestamp"
    ),
    "weather_readings": (
        "id bigint, zone_id bigint, recorded_at timestamp, rainfall_mm decimal(6,2), rainfall_1h decimal(6,2), "
        "rainfall_24h decimal(6,2), wind_speed decimal(5,2), humidity decimal(5,2), visibility decimal(6,2), "
        "flood_alert boolean, data_source string, created_at timestamp"
    ),
    "weather_feed": (
        "message_id string, zone_id bigint, recorded_at timestamp, received_at timestamp, payload string"
    ),
    "volume_readings": (
        "id bigint, zone_id bigint, recorded_at timestamp, order_volume int, baseline_volume int, "
        "created_at timestamp"
    ),
    "claims": (
        "id bigint, claim_number string, policy_id bigint, user_id bigint, zone_id bigint, trigger_type string, "
        "trigger_value decimal(8,2), trigger_threshold decimal(8,2), claim_amount decimal(10,2), status string, "
        f"fraud_score decimal(4,2), fraud_flags {FLAG}, weather_data_id bigint, auto_generated boolean, "
        "approved_at timestamp, rejected_reason string, created_at timestamp, updated_at timestamp"
    ),
    "payouts": (
        "id bigint, payout_number string, claim_id bigint, user_id bigint, amount decimal(10,2), "
        "payment_method string, upi_id string, gateway_ref string, status string, initiated_at timestamp, "
        "completed_at timestamp, failure_reason string, is_simulated boolean, created_at timestamp"
    ),
    "hourly_covers": (
        "id bigint, user_id bigint, zone_id bigint, duration_hours int, premium_paid decimal(8,2), "
        "coverage_amount decimal(10,2), activated_at timestamp, expires_at timestamp, status string, "
        "triggered boolean, payout_amount decimal(10,2), created_at timestamp"
    ),
    "claim_reviews": (
        "review_id bigint, claim_id bigint, status string, rejected_reason string, reviewer string, "
        "confirmed_fraud boolean, reviewed_at timestamp"
    ),
    "fraud_logs": (
        "id bigint, claim_id bigint, user_id bigint, check_type string, risk_score decimal(4,2), "
        f"flags {FLAG}, raw_features string, model_output string, action_taken string, created_at timestamp"
    ),
    "risk_forecasts": (
        "zone_id bigint, forecast_date date, risk_level string, predicted_rainfall_mm decimal(6,2), "
        "confidence_pct int, disruption_probability decimal(4,2), recommended_coverage string, "
        "created_at timestamp"
    ),
}


# Declared defaults, as SQL; NOW stands for the time of the import. A column without one must be there or may be NULL.
NOW = "now"
DEFAULTS: dict[str, dict[str, str]] = {
    "zones": {"city": "'Mumbai'", "zone_multiplier": "1.0", "is_active": "true", "created_at": NOW},
    "riders": {"is_active": "true", "is_verified": "false", "risk_score": "5.0", "created_at": NOW, "updated_at": NOW},
    "policies": {"status": "'active'", "auto_renew": "true", "total_paid": "0", "claims_count": "0", "created_at": NOW,
                 "updated_at": NOW},
    "premium_charges": {"safety_discount": "0", "payment_status": "'pending'", "created_at": NOW},
    "weather_readings": {"recorded_at": NOW, "rainfall_mm": "0", "rainfall_1h": "0", "rainfall_24h": "0", "wind_speed": "0",
                         "humidity": "0", "visibility": "10", "flood_alert": "false", "created_at": NOW},
    "volume_readings": {"recorded_at": NOW, "created_at": NOW},
    "claims": {"status": "'pending'", "fraud_score": "0", "fraud_flags": "array()", "auto_generated": "true", "created_at": NOW,
               "updated_at": NOW},
    "payouts": {"status": "'pending'", "payment_method": "'upi'", "initiated_at": NOW, "is_simulated": "true", "created_at": NOW},
    "fraud_logs": {"flags": "array()", "created_at": NOW},
}
# Columns that an import can't do without.
REQUIRED: dict[str, set[str]] = {
    "zones": {"id", "name", "flood_risk_score"},
    "riders": {"id", "full_name", "phone", "platform"},
    "policies": {"id", "user_id", "zone_id", "policy_number", "coverage_amount", "weekly_premium", "start_date", "end_date"},
    "premium_charges": {"id", "policy_id", "user_id", "week_start", "week_end", "base_rate", "flood_risk_score", "zone_multiplier",
                        "final_premium"},
    "weather_readings": {"id", "zone_id"},
    "volume_readings": {"id", "zone_id", "order_volume", "baseline_volume"},
    "claims": {"id", "claim_number", "policy_id", "user_id", "zone_id", "trigger_type", "claim_amount"},
    "payouts": {"id", "payout_number", "claim_id", "user_id", "amount"},
    "fraud_logs": {"id", "user_id", "check_type", "risk_score"},
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def load_table(spark: SparkSession, name: str, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of one table in Parquet, JSON or CSV; columns absent from the files read as NULL.

    ``fmt="jdbc"`` reads a live database table (``options`` carry url,
    dbtable, user, ...) and casts it to the same schema.
    """
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").options(**options).load()
        have = {c.lower(): c for c in raw.columns}
        return raw.select(*[
            (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema(name).fields
        ])
    reader = spark.read.schema(schema(name)).options(**options)
    return reader.format(fmt).load(path)


def import_table(spark: SparkSession, name: str, path: str, t: datetime, fmt: str = "csv", **options) -> DataFrame:
    """An export of table ``name`` in its declared types, taken over at ``t``.

    Columns are found by name, in any order. One that the export lacks gets
    its declared default on every row, or NULL if it has none; an export
    without a required column is refused. NULLs in columns that the export
    has stay NULL. CSV files have a header line.
    """
    options = {"header": True, "multiLine": True, "escape": '"'} | options if fmt == "csv" else options
    raw = spark.read.options(**options).format(fmt).load(path)
    have = {c.lower(): c for c in raw.columns}
    missing = sorted(REQUIRED.get(name, set()) - set(have))
    if missing:
        raise ValueError(f"The export of {name} lacks {', '.join(missing)}")

    def column(field: str) -> Column:
        if field in have:
            return F.col(f"`{have[field]}`")
        default = DEFAULTS.get(name, {}).get(field, "NULL")
        return ts(t) if default == NOW else F.expr(default)

    return raw.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields])


class Tables:
    """The portfolio tables below one folder, one ``<name>.parquet`` each."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._overrides: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return load_table(self.spark, name, self.path(name), self.fmt)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set in which ``name`` is replaced by ``df`` (what-if runs, new snapshots)."""
        other = Tables(self.spark, self.root, self.fmt)
        other._overrides = dict(self._overrides)
        other._overrides[name] = df
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
