"""Forecast, alert and exposure jobs at an evaluation instant ``t``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parasol.functions.expressions import ts
from parasol.functions.rules import DEFAULT_AS_OF
from parasol.operators import forecast, outlook
from parasol.operators.reports import created_by
from parasol.plans.zones import _tables, latest_weather
from parasol.sources import ledger
from parasol.sources.current import CurrentTables


def zone_forecast(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each zone's next forecasts, stored or derived from its flood risk."""
    tb = _tables(spark, root)
    return forecast.zone_forecast(tb.zones, tb.risk_forecasts, ts(t))


def forecast_alerts(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-zone flood alert level, recommendation, surge warning and current rain."""
    tb = _tables(spark, root)
    fc = forecast.zone_forecast(tb.zones, tb.risk_forecasts, ts(t))
    return forecast.forecast_alerts(tb.zones, fc, latest_weather(tb, t))


def zone_exposure(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Active riders, active policies and cover at risk per zone, with current rain."""
    tb = _tables(spark, root)
    c = ts(t)
    return forecast.zone_exposure(tb.zones, created_by(tb.riders, c), created_by(tb.policies, c),
                                  latest_weather(tb, t), compat=compat)


def predicted_claims(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Expected claims and payout per zone for tomorrow."""
    tb = _tables(spark, root)
    return forecast.predicted_claims(tb.risk_forecasts, tb.zones, tb.policies, ts(t))


def portfolio_exposure(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total active cover at risk and total predicted payout for tomorrow."""
    return forecast.portfolio_exposure(zone_exposure(spark, root, t), predicted_claims(spark, root, t))


def forecast_build(spark: SparkSession, root: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flood forecasts of the newest issue and of the 30 before, each from what was known at its midnight."""
    tb = _tables(spark, root)
    return outlook.build_forecasts(tb.zones, tb.weather_readings, ts(t))


def run_forecast_build(spark: SparkSession, root: str, out_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the newest issue's forecasts to the forecast table; returns the rows added.

    Jobs on the same folder read the newest issue for each zone and date. A
    rerun for the same day adds nothing.
    """
    tb = CurrentTables(spark, root, out_dir)
    newest = outlook.build_forecasts(tb.zones, tb.weather_readings, ts(t), issues=1)
    return ledger.append_ledger(outlook.forecast_rows(newest), tb.path_of("risk_forecasts"),
                                ["zone_id", "forecast_date", "created_at"])
