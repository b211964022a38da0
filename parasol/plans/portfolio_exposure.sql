-- Total active cover at risk and total payout predicted for tomorrow.
WITH f AS (
  SELECT DISTINCT zone_id, risk_level, predicted_rainfall_mm, disruption_probability FROM risk_forecasts
  WHERE forecast_date = DATE '2024-02-13' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND zone_id IN (SELECT id FROM zones)
), p AS (
  SELECT zone_id, sum(coverage_amount) AS cover FROM policies WHERE status = 'active' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY zone_id
)
SELECT (SELECT coalesce(sum(coverage_amount), 0) FROM policies WHERE status = 'active' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
          AND zone_id IN (SELECT id FROM zones)) AS total_exposure,
       (SELECT CAST(coalesce(sum(round(p.cover * f.disruption_probability * 0.75, 0)), 0) AS BIGINT)
          FROM f LEFT JOIN p ON p.zone_id = f.zone_id) AS total_predicted_payout
