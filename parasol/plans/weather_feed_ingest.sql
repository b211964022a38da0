-- One reading per distinct valid message (earliest delivery), with the provider fields mapped to units.
WITH first AS (
  SELECT * FROM weather_feed QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
), ok AS (
  SELECT f.*, json_valid(payload) AND json_type(payload) = 'OBJECT' AS good FROM first f
), m AS (
  SELECT ok.*, TRY_CAST(json_extract(payload, '$.rain."1h"') AS DOUBLE) AS r1, TRY_CAST(json_extract(payload, '$.rain."3h"') AS DOUBLE) AS r3,
         TRY_CAST(json_extract(payload, '$.wind.speed') AS DOUBLE) AS ws, TRY_CAST(json_extract(payload, '$.main.humidity') AS DOUBLE) AS hu,
         TRY_CAST(json_extract(payload, '$.visibility') AS DOUBLE) AS vi
  FROM ok WHERE good AND zone_id IS NOT NULL AND recorded_at IS NOT NULL
    AND zone_id IN (SELECT id FROM zones WHERE is_active)
)
SELECT message_id, zone_id, recorded_at, received_at,
       CAST(CASE WHEN r3 IS NOT NULL AND r3 <> 0 THEN r3 WHEN r1 IS NOT NULL AND r1 <> 0 THEN r1 ELSE 0 END AS DECIMAL(6,2)) AS rainfall_mm,
       CAST(coalesce(r1, 0) AS DECIMAL(6,2)) AS rainfall_1h,
       CAST(CASE WHEN r3 IS NOT NULL AND r3 <> 0 THEN r3 * 8 ELSE 0 END AS DECIMAL(6,2)) AS rainfall_24h,
       CAST(coalesce(ws * 3.6, 0) AS DECIMAL(5,2)) AS wind_speed,
       CAST(coalesce(hu, 0) AS DECIMAL(5,2)) AS humidity,
       CAST(CASE WHEN vi IS NULL OR vi = 0 THEN 10000 ELSE vi END / 1000 AS DECIMAL(6,2)) AS visibility,
       CAST(CASE WHEN r3 IS NOT NULL AND r3 <> 0 THEN r3 WHEN r1 IS NOT NULL AND r1 <> 0 THEN r1 ELSE 0 END AS DECIMAL(6,2)) >= 60 AS flood_alert,
       payload AS raw_data
FROM m
