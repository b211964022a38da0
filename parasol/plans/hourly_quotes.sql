-- Three on-demand packages per rider priced from the home zone's multiplier and current rain.
WITH w AS (
  SELECT zone_id, rainfall_mm FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), z AS (
  SELECT z.id AS zone_id, z.zone_multiplier, coalesce(w.rainfall_mm, 0) AS rain FROM zones z LEFT JOIN w ON w.zone_id = z.id
), pk AS (SELECT * FROM (VALUES (1, 1.0), (3, 0.9), (6, 0.8)) v(hours, factor))
SELECT r.id AS user_id, z.zone_id, pk.hours,
       CAST(round(4 * z.zone_multiplier * (CASE WHEN rain > 30 THEN 1.5 WHEN rain > 15 THEN 1.2 ELSE 1.0 END) * pk.hours * pk.factor, 2) AS DECIMAL(8,2)) AS premium,
       CAST(200 * pk.hours AS DECIMAL(10,2)) AS coverage,
       CASE WHEN rain > 30 THEN 'HIGH' WHEN rain > 15 THEN 'MEDIUM' ELSE 'LOW' END AS storm_risk,
       CAST(CASE WHEN rain > 30 THEN 1.5 WHEN rain > 15 THEN 1.2 ELSE 1.0 END AS DECIMAL(3,2)) AS surcharge
FROM riders r JOIN z ON z.zone_id = r.zone_id, pk
