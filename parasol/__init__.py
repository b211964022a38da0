"""parasol: parametric income insurance analytics on Apache Spark.

Every job is a DataFrame plan over the whole portfolio at an explicit point in
time ``t``: zone triggers, claims and payouts, fraud scoring, pricing, hourly
cover, rider trust, forecasts, exposure and reports.
"""

__version__ = "0.1.0"
