-- Premiums paid (policy's zone, week paid) against payouts completed (claim's zone, week completed), Monday weeks.
WITH prem AS (
  SELECT p.zone_id, CAST(date_trunc('week', c.paid_at) AS DATE) AS week_start, sum(c.final_premium) AS premiums
  FROM premium_charges c JOIN policies p ON p.id = c.policy_id
  WHERE c.payment_status = 'paid' AND c.paid_at IS NOT NULL GROUP BY 1, 2
), pay AS (
  SELECT c.zone_id, CAST(date_trunc('week', p.completed_at) AS DATE) AS week_start, sum(p.amount) AS payouts, count(*) AS n
  FROM payouts p JOIN claims c ON c.id = p.claim_id
  WHERE p.status = 'completed' AND p.completed_at IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(prem.zone_id, pay.zone_id) AS zone_id, coalesce(prem.week_start, pay.week_start) AS week_start,
       coalesce(premiums, 0) AS premiums, coalesce(payouts, 0) AS payouts, coalesce(n, 0) AS payout_count,
       CAST(CASE WHEN coalesce(premiums, 0) > 0 THEN round(coalesce(payouts, 0) / premiums, 4) END AS DECIMAL(12,4)) AS loss_ratio
FROM prem FULL JOIN pay ON pay.zone_id = prem.zone_id AND pay.week_start = prem.week_start
