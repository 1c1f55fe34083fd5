-- One live 14-day window and 36 backfill windows of 20 days per core sensor.
WITH core AS (
  SELECT sensor_id, station_id, lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) AS parameter FROM sensors
),
windows AS (
  SELECT 'live' AS mode, 0 AS slice_no, TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 14 DAY AS w_from, TIMESTAMP '2026-01-01 00:00:00' AS w_to
  UNION ALL
  SELECT 'backfill', CAST(i AS INTEGER), TIMESTAMP '2026-01-01 00:00:00' - INTERVAL (20 * (i + 1)) DAY,
         TIMESTAMP '2026-01-01 00:00:00' - INTERVAL (20 * i) DAY
  FROM range(0, 36) r(i)
)
SELECT c.sensor_id, c.station_id, c.parameter, w.mode, CAST(w.slice_no AS INTEGER) AS slice_no,
       strftime(w.w_from, '%Y-%m-%dT%H:%M:%SZ') AS date_from, strftime(w.w_to, '%Y-%m-%dT%H:%M:%SZ') AS date_to,
       strftime(w.w_from, '%Y-%m-%d') AS weather_start, strftime(w.w_to, '%Y-%m-%d') AS weather_end
FROM core c CROSS JOIN windows w
WHERE c.parameter IN ('pm25', 'temperature', 'relativehumidity')
