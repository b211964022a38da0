-- Noise-free rate card, clipped to 30-300.
WITH w AS (
  SELECT zone_id, rainfall_mm, rainfall_24h FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), pc AS (
  SELECT user_id, count(*) AS n FROM claims
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND status IS NOT NULL AND status <> 'fraud_hold' GROUP BY user_id
), f AS (
  SELECT r.id AS user_id, z.id AS zone_id, z.flood_risk_score, z.zone_multiplier, CAST(2000 AS DECIMAL(10,2)) AS coverage_amount,
         coalesce(r.risk_score, 5) AS rider_risk_score, coalesce(w.rainfall_mm, 0) AS rainfall_mm,
         coalesce(w.rainfall_24h, 0) AS rainfall_24h, CAST(coalesce(pc.n, 0) AS INTEGER) AS past_claims
  FROM riders r JOIN zones z ON z.id = r.zone_id LEFT JOIN w ON w.zone_id = z.id LEFT JOIN pc ON pc.user_id = r.id
)
SELECT user_id, zone_id,
       CAST(round(least(greatest(0.03 * coverage_amount + 0.9 * flood_risk_score * zone_multiplier
            + CASE WHEN rainfall_mm > 30 THEN 8 ELSE 0 END + 0.4 * rider_risk_score
            - CASE WHEN past_claims = 0 THEN 0.006 * coverage_amount ELSE 0 END, 30), 300), 2) AS DECIMAL(8,2)) AS premium
FROM f
