"""compat=True multiplies sums along joined tables; figures worked out by hand on a tiny portfolio.

Rider 1 has two policies, three charges of 50, two claims and one payout of
1500; rider 2 of the same zone has nothing. So rider 1's rows join to
2 x 3 x 2 x 1 = 12 lines.
"""

from datetime import timedelta

import pytest

from parasol.plans import forecast, reports, trust
from tiny import T0, claim, d, policy, rider, write_tables, zone


@pytest.fixture(scope="module")
def portfolio(spark):
    day = T0 - timedelta(days=1)
    charges = [{"id": i, "policy_id": 1, "user_id": 1, "final_premium": d("50.00"), "payment_status": "paid", "created_at": day}
               for i in range(3)]
    payout = {"id": 1, "claim_id": 1, "user_id": 1, "amount": d("1500.00"), "status": "completed", "created_at": day}
    return write_tables(spark, zones=[zone(1)], riders=[rider(1), rider(2)], policies=[policy(1, 1), policy(2, 1)],
                        premium_charges=charges, payouts=[payout],
                        claims=[claim(1, 1, day, status="paid"), claim(2, 1, day, status="rejected")])


def test_admin_overview(spark, portfolio):
    row = reports.admin_overview(spark, portfolio, compat=True).first()
    assert (row.total_riders, row.active_policies, row.total_claims, row.paid_claims) == (2, 2, 2, 1)
    assert float(row.total_premiums) == 50 * 12 and float(row.total_payouts) == 1500 * 12
    plain = reports.admin_overview(spark, portfolio).first()
    assert float(plain.total_premiums) == 150 and float(plain.total_payouts) == 1500


def test_zone_figures(spark, portfolio):
    # The paid claim of 1500 meets 2 riders x 2 policies; each cover of 2000 meets 2 riders.
    assert float(reports.zone_breakdown(spark, portfolio, compat=True).first().total_payouts) == 1500 * 4
    assert float(forecast.zone_exposure(spark, portfolio, compat=True).first().total_exposure) == 2000 * 2 * 2


def test_trust_profile(spark, portfolio):
    got = {r.user_id: float(r.total_recovered) for r in trust.trust_profile(spark, portfolio, compat=True).collect()}
    assert got == {1: 1500 * 2 * 2, 2: 0}
