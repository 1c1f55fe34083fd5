-- Sliced backfill: windows restart in each 20-day slice, labelled rows, newest slice wins per key.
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
  SELECT *, CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(ts)) / 1728000000000) AS INTEGER) AS slice_no
  FROM typed WHERE ts IS NOT NULL AND received_at <= TIMESTAMP '2026-01-01 00:00:00' AND ts > TIMESTAMP '2024-01-12 00:00:00' AND ts <= TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
),
wide AS (
  SELECT station_id, slice_no, ts AS timestamp,
         avg(value) FILTER (WHERE parameter = 'pm25') AS pm25,
         avg(value) FILTER (WHERE parameter = 'temperature') AS temperature,
         avg(value) FILTER (WHERE parameter = 'relativehumidity') AS relativehumidity
  FROM readings
  WHERE parameter IN ('pm25', 'temperature', 'relativehumidity') AND value IS NOT NULL
  GROUP BY station_id, slice_no, ts
),
filled AS (
  SELECT station_id, slice_no, timestamp,
         coalesce(pm25,
                  last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                  first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)) AS pm25,
         coalesce(temperature,
                  last_value(temperature IGNORE NULLS) OVER (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS temperature,
         coalesce(relativehumidity,
                  last_value(relativehumidity IGNORE NULLS) OVER (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS relativehumidity
  FROM wide
),
stage1 AS (
  SELECT *,
         avg(pm25) OVER w24 AS pm25_rolling_24h_mean,
         coalesce(var_samp(pm25) OVER w24, 0.0) AS pm25_rolling_24h_var,
         lag(pm25, 1) OVER w AS raw1, lag(pm25, 6) OVER w AS raw6, lag(pm25, 24) OVER w AS raw24,
         lead(pm25, 24) OVER w AS ahead,
         CAST(hour(timestamp) AS INTEGER) AS hour,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week
  FROM filled
  WINDOW w AS (PARTITION BY station_id, slice_no ORDER BY timestamp),
         w24 AS (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
feats AS (
  SELECT station_id, slice_no, timestamp, pm25, pm25_rolling_24h_mean, pm25_rolling_24h_var,
         coalesce(raw1, first_value(raw1 IGNORE NULLS) OVER wf) AS pm25_lag_1h,
         coalesce(raw6, first_value(raw6 IGNORE NULLS) OVER wf) AS pm25_lag_6h,
         coalesce(raw24, first_value(raw24 IGNORE NULLS) OVER wf) AS pm25_lag_24h,
         hour, day_of_week,
         avg(ahead) OVER (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS target_24h_mean,
         temperature, relativehumidity
  FROM stage1
  WINDOW wf AS (PARTITION BY station_id, slice_no ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
weather AS (
  SELECT station_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS hour_key,
         CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(wind_direction AS DOUBLE) AS wind_direction,
         CAST(surface_pressure AS DOUBLE) AS surface_pressure
  FROM weather_hours
  QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', time AT TIME ZONE 'UTC') ORDER BY issued_at DESC, wind_speed DESC NULLS LAST) = 1
),
per_slice AS (
SELECT f.station_id, f.slice_no, f.timestamp, f.pm25, f.pm25_rolling_24h_mean, f.pm25_rolling_24h_var, f.pm25_lag_1h,
       f.pm25_lag_6h, f.pm25_lag_24h, f.target_24h_mean, f.temperature, f.relativehumidity, f.hour, f.day_of_week,
       x.surface_pressure, x.wind_speed, x.wind_direction,
       CASE WHEN coalesce(x.wind_speed, 0) + 1 = 0 THEN NULL ELSE f.pm25_lag_1h / (coalesce(x.wind_speed, 0) + 1) END AS pm25_wind_interaction,
       coalesce(f.temperature, 0) * coalesce(f.relativehumidity, 0) AS temp_humidity_interaction
FROM feats f LEFT JOIN weather x ON f.station_id = x.station_id AND date_trunc('hour', f.timestamp) = x.hour_key
WHERE f.pm25 IS NOT NULL AND f.pm25_rolling_24h_mean IS NOT NULL AND f.target_24h_mean IS NOT NULL

)
SELECT * EXCLUDE (slice_no) FROM per_slice QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY slice_no) = 1
