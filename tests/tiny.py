"""Small hand-made tables for boundary tests; every row here is made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

from parasol.sources.tables import SCHEMAS, Tables, schema

T0 = datetime(2024, 2, 12, 6, 0, tzinfo=timezone.utc)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def d(x) -> Decimal:
    return Decimal(str(x))


def write_tables(spark, **tables: list[dict]) -> Tables:
    """Write each given table (rows as dicts, missing columns NULL) to a fresh folder; absent tables are empty."""
    root = tempfile.mkdtemp(prefix="tiny-", dir="/tmp")
    for name in SCHEMAS:
        sch = schema(name)
        rows = [tuple(r.get(f.name) for f in sch.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, sch).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return Tables(spark, root)


def zone(zid, risk="8.50", mult="1.850", active=True, name=None):
    return {"id": zid, "name": name or f"zone-{zid}", "city": "Mumbai", "flood_risk_score": d(risk),
            "zone_multiplier": d(mult), "is_active": active, "created_at": utc(2023, 1, 1)}


def rider(rid, zone_id=1, trust=None, phone=None, active=True, risk=None, created=utc(2023, 6, 1), **kw):
    row = {"id": rid, "full_name": f"Rider {rid}", "phone": phone or f"90000{rid:05d}", "platform": "swiggy",
           "zone_id": zone_id, "is_active": active, "trust_score": trust, "risk_score": None if risk is None else d(risk),
           "created_at": created}
    row.update(kw)
    return row


def policy(pid, user_id, zone_id=1, cover=2000, status="active", start=date(2024, 2, 10), end=date(2024, 2, 17),
           created=utc(2024, 2, 10), auto_renew=True):
    return {"id": pid, "user_id": user_id, "zone_id": zone_id, "policy_number": f"POL-{pid}", "status": status,
            "coverage_amount": d(cover), "weekly_premium": d("75.00"), "start_date": start, "end_date": end,
            "auto_renew": auto_renew, "created_at": created}


def claim(cid, user_id, created, policy_id=1, zone_id=1, trigger_type="rainfall", status="approved", score=None,
          amount="1500.00"):
    return {"id": cid, "claim_number": f"CLM-{cid}", "policy_id": policy_id, "user_id": user_id, "zone_id": zone_id,
            "trigger_type": trigger_type, "claim_amount": d(amount), "status": status,
            "fraud_score": None if score is None else d(score), "created_at": created}


def reading(rid, zone_id, recorded, rain, created=None):
    return {"id": rid, "zone_id": zone_id, "recorded_at": recorded, "rainfall_mm": d(rain), "rainfall_24h": d(rain),
            "flood_alert": float(rain) >= 60, "created_at": created or recorded}


def volume(vid, zone_id, recorded, orders, baseline=200, created=None):
    return {"id": vid, "zone_id": zone_id, "recorded_at": recorded, "order_volume": orders, "baseline_volume": baseline,
            "created_at": created or recorded}
