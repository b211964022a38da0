"""Business constants of the insurance rules, in one place.

Thresholds, ratios and price factors are the product's published rules; every
job reads them from here.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Default evaluation time of the reporting jobs: a Monday 06:00 UTC, the slot of the weekly trust run.
DEFAULT_AS_OF = datetime(2024, 2, 12, 6, 0, 0, tzinfo=timezone.utc)

ADMIN_PHONE = "9999999999"

# Trigger thresholds: rain in mm over 3 hours, order drop in percent.
RAIN_TRIGGER_MM = 60
DROP_TRIGGER_PCT = 40
DEFAULT_BASELINE_VOLUME = 150

# Payout ratio by trigger type.
PAYOUT_RATIO = {"combined": "1.00", "rainfall": "0.75", "volume_drop": "0.50", "none": "0.00"}

# Claim repeat suppression and fraud look-backs.
SUPPRESS_HOURS = 4
DUPLICATE_HOURS = 6
VELOCITY_DAYS = 7
HISTORY_DAYS = 30
SWEEP_MINUTES = 30

# Claim status from fraud score (strict comparisons).
HOLD_ABOVE = 7.5
PENDING_ABOVE = 5

# The fraud model's score counts as a flag above this.
MODEL_FLAG_ABOVE = 3

# Trust tiers: name, minimum score, discount percent, perks unlocked.
TRUST_TIERS = [
    ("Elite", 85, 20, 10),
    ("Trusted", 65, 12, 6),
    ("Good", 45, 6, 3),
    ("Building", 25, 2, 1),
    ("New", 0, 0, 0),
]
TRUST_START = 50

# Weekly premium: base rate on cover, default cover and rider risk.
BASE_RATE = "0.03"
DEFAULT_COVER = 2000
DEFAULT_RIDER_RISK = 5
PREMIUM_FLOOR = 30
PREMIUM_CAP = 300

# Hourly cover packages: (hours, factor) and the per-hour base price.
HOURLY_PACKAGES = [(1, "1.0"), (3, "0.9"), (6, "0.8")]
HOURLY_BASE = 4
HOURLY_COVER_PER_HOUR = 200

# Forecast risk levels in order of severity.
RISK_LEVELS = ["LOW", "MEDIUM", "HIGH", "EXTREME"]

# Allowed status values of the ledgers.
POLICY_STATUSES = ["active", "expired", "cancelled", "suspended"]
CLAIM_STATUSES = ["pending", "approved", "rejected", "paid", "fraud_hold"]
TRIGGER_TYPES = ["rainfall", "volume_drop", "combined"]
PAYOUT_STATUSES = ["pending", "processing", "completed", "failed"]
PAYMENT_STATUSES = ["pending", "paid", "failed"]
REVIEW_STATUSES = ["approved", "rejected", "fraud_hold", "pending"]
