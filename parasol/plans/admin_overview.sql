-- Portfolio headline figures over non-admin riders, each figure taken on its own table.
WITH u AS (SELECT * FROM riders WHERE phone <> '9999999999' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'),
p AS (SELECT * FROM policies WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND user_id IN (SELECT id FROM u)),
ch AS (SELECT * FROM premium_charges WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND user_id IN (SELECT id FROM u)),
c AS (SELECT * FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND user_id IN (SELECT id FROM u)),
pay AS (SELECT * FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND user_id IN (SELECT id FROM u)),
f AS (
  SELECT (SELECT count(*) FROM u) AS total_riders,
         (SELECT count(*) FROM p WHERE status = 'active') AS active_policies,
         (SELECT count(*) FROM u WHERE created_at > TIMESTAMPTZ '2024-02-12 06:00:00+00' - INTERVAL 7 DAY) AS new_this_week,
         (SELECT coalesce(sum(final_premium), 0) FROM ch) AS total_premiums,
         (SELECT count(*) FROM c) AS total_claims,
         (SELECT count(*) FROM c WHERE status = 'paid') AS paid_claims,
         (SELECT count(*) FROM c WHERE status = 'fraud_hold') AS fraud_blocked,
         (SELECT coalesce(sum(amount), 0) FROM pay WHERE status = 'completed') AS total_payouts,
         (SELECT coalesce(avg(fraud_score::DOUBLE), 0) FROM c) AS avg_fraud_score
)
SELECT *, CAST(round(100 * total_payouts / CASE WHEN total_premiums = 0 THEN 1 ELSE total_premiums END, 2) AS DECIMAL(12,2)) AS loss_ratio
FROM f
