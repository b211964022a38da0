-- Expected claims and payout per zone for tomorrow from stored forecasts and the active book.
WITH f AS (
  SELECT DISTINCT zone_id, risk_level, predicted_rainfall_mm, disruption_probability FROM risk_forecasts
  WHERE forecast_date = DATE '2024-02-13' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND zone_id IN (SELECT id FROM zones)
), p AS (
  SELECT zone_id, count(*) AS n, sum(coverage_amount) AS cover FROM policies
  WHERE status = 'active' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY zone_id
)
SELECT f.zone_id, f.risk_level, f.predicted_rainfall_mm, f.disruption_probability, coalesce(p.n, 0) AS policies_at_risk,
       CAST(round(coalesce(p.n, 0) * f.disruption_probability, 0) AS BIGINT) AS predicted_claims,
       CAST(round(p.cover * f.disruption_probability * 0.75, 0) AS BIGINT) AS predicted_payout
FROM f LEFT JOIN p ON p.zone_id = f.zone_id
