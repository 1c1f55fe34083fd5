-- Maximal runs of rows whose PM2.5 stays null after gap filling.
WITH typed AS (
  SELECT reading_id, station_id, sensor_id,
         lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) AS parameter,
         CASE WHEN regexp_matches(period_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
              THEN (TRY_CAST(CASE WHEN regexp_matches(period_end, '(Z|[+-]\d{2}:\d{2})$')
                                  THEN regexp_replace(period_end, 'Z$', '+00:00')
                                  ELSE period_end || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
         END AS ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         received_at AT TIME ZONE 'UTC' AS received_at
  FROM measurements
),
readings AS (
  SELECT * FROM typed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
),
wide AS (
  SELECT station_id, ts AS timestamp,
         avg(value) FILTER (WHERE parameter = 'pm25') AS pm25,
         avg(value) FILTER (WHERE parameter = 'temperature') AS temperature,
         avg(value) FILTER (WHERE parameter = 'relativehumidity') AS relativehumidity
  FROM readings
  WHERE parameter IN ('pm25', 'temperature', 'relativehumidity') AND value IS NOT NULL
  GROUP BY station_id, ts
),
filled AS (
  SELECT station_id, timestamp,
         coalesce(pm25,
                  last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                  first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)) AS pm25,
         coalesce(temperature,
                  last_value(temperature IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS temperature,
         coalesce(relativehumidity,
                  last_value(relativehumidity IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS relativehumidity
  FROM wide
),
runs AS (
  SELECT *, sum(CASE WHEN pm25 IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM filled
)
SELECT station_id, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS n_rows
FROM runs WHERE pm25 IS NULL GROUP BY station_id, run
