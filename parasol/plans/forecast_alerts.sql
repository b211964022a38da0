-- Worst forecast level ahead per zone, first recommendation, surge warning and current rain.
WITH s AS (
  SELECT * FROM risk_forecasts WHERE forecast_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY created_at DESC, risk_level DESC NULLS LAST,
          predicted_rainfall_mm DESC NULLS LAST, disruption_probability DESC NULLS LAST, confidence_pct DESC NULLS LAST,
          recommended_coverage DESC NULLS LAST) = 1
), kept AS (
  SELECT zone_id, forecast_date, risk_level, recommended_coverage, predicted_rainfall_mm FROM s WHERE zone_id IN (SELECT id FROM zones)
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY forecast_date) <= 3
), fc AS (
  SELECT * FROM kept
  UNION ALL
  SELECT id, DATE '2024-02-13', CASE WHEN flood_risk_score >= 8 THEN 'HIGH' WHEN flood_risk_score >= 6 THEN 'MEDIUM' ELSE 'LOW' END,
         CASE WHEN flood_risk_score >= 7 THEN 'demand' ELSE 'weekly' END,
         CAST(round(8.5 * flood_risk_score, 1) AS DECIMAL(6,2)) FROM zones WHERE id NOT IN (SELECT zone_id FROM kept)
  UNION ALL
  SELECT id, DATE '2024-02-14', CASE WHEN flood_risk_score >= 7 THEN 'EXTREME' ELSE 'HIGH' END, 'weekly',
         CAST(round(11 * flood_risk_score, 1) AS DECIMAL(6,2))
  FROM zones WHERE id NOT IN (SELECT zone_id FROM kept)
), lv AS (
  SELECT zone_id,
         max(CASE risk_level WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'EXTREME' THEN 4 END) AS k,
         arg_min(recommended_coverage, forecast_date) AS rec
  FROM fc GROUP BY zone_id
), worst AS (
  SELECT zone_id, forecast_date AS day, predicted_rainfall_mm AS rain FROM fc WHERE risk_level IN ('LOW', 'MEDIUM', 'HIGH', 'EXTREME')
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY CASE risk_level WHEN 'LOW' THEN 4 WHEN 'MEDIUM' THEN 3 WHEN 'HIGH' THEN 2 ELSE 1 END,
          forecast_date) = 1
), w AS (
  SELECT zone_id, rainfall_mm FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), j AS (
  SELECT z.id AS zone_id, z.name, ['LOW', 'MEDIUM', 'HIGH', 'EXTREME'][coalesce(lv.k, 1)] AS alert_level,
         coalesce(lv.rec, 'none') AS recommendation, coalesce(w.rainfall_mm, 0) AS current_rainfall_mm,
         worst.day, worst.rain
  FROM zones z LEFT JOIN lv ON lv.zone_id = z.id LEFT JOIN worst ON worst.zone_id = z.id LEFT JOIN w ON w.zone_id = z.id
)
SELECT zone_id, alert_level, recommendation, alert_level IN ('HIGH', 'EXTREME') AS surge_warning, current_rainfall_mm,
       'Zone ' || name || ': flood alert level ' || alert_level || coalesce(' on ' || CAST(day AS VARCHAR), '')
         || coalesce(', ' || CAST(rain AS VARCHAR) || ' mm of rain expected', '') || '.' AS alert_message
FROM j
