-- First three stored forecasts from today per zone (latest row per date), else two derived from flood risk.
WITH s AS (
  SELECT * FROM risk_forecasts WHERE forecast_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY created_at DESC, risk_level DESC NULLS LAST,
          predicted_rainfall_mm DESC NULLS LAST, disruption_probability DESC NULLS LAST, confidence_pct DESC NULLS LAST,
          recommended_coverage DESC NULLS LAST) = 1
), kept AS (
  SELECT * FROM s WHERE zone_id IN (SELECT id FROM zones)
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY forecast_date) <= 3
), bare AS (SELECT id AS zone_id, flood_risk_score AS r FROM zones WHERE id NOT IN (SELECT zone_id FROM kept))
SELECT zone_id, forecast_date, 'stored' AS source, risk_level, predicted_rainfall_mm, confidence_pct,
       disruption_probability, recommended_coverage FROM kept
UNION ALL
SELECT zone_id, DATE '2024-02-13', 'fallback', CASE WHEN r >= 8 THEN 'HIGH' WHEN r >= 6 THEN 'MEDIUM' ELSE 'LOW' END,
       CAST(round(8.5 * r, 1) AS DECIMAL(6,2)), 68, CAST(round(r * 0.1, 2) AS DECIMAL(4,2)),
       CASE WHEN r >= 7 THEN 'demand' ELSE 'weekly' END FROM bare
UNION ALL
SELECT zone_id, DATE '2024-02-14', 'fallback', CASE WHEN r >= 7 THEN 'EXTREME' ELSE 'HIGH' END,
       CAST(round(11 * r, 1) AS DECIMAL(6,2)), 54, CAST(round(least(0.13 * r, 0.95), 2) AS DECIMAL(4,2)), 'weekly' FROM bare
