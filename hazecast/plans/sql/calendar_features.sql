-- UTC hour and weekday (Monday 0) of each wide row.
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
)
SELECT station_id, timestamp, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week FROM wide
