-- Gap-filled PM2.5 with rolling stats, lags, calendar and label; rows with PM2.5 and a rolling mean.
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
stage1 AS (
  SELECT *,
         avg(pm25) OVER w24 AS pm25_rolling_24h_mean,
         coalesce(var_samp(pm25) OVER w24, 0.0) AS pm25_rolling_24h_var,
         lag(pm25, 1) OVER w AS raw1, lag(pm25, 6) OVER w AS raw6, lag(pm25, 24) OVER w AS raw24,
         lead(pm25, 24) OVER w AS ahead,
         CAST(hour(timestamp) AS INTEGER) AS hour,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week
  FROM filled
  WINDOW w AS (PARTITION BY station_id ORDER BY timestamp),
         w24 AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
feats AS (
  SELECT station_id, timestamp, pm25, pm25_rolling_24h_mean, pm25_rolling_24h_var,
         coalesce(raw1, first_value(raw1 IGNORE NULLS) OVER wf) AS pm25_lag_1h,
         coalesce(raw6, first_value(raw6 IGNORE NULLS) OVER wf) AS pm25_lag_6h,
         coalesce(raw24, first_value(raw24 IGNORE NULLS) OVER wf) AS pm25_lag_24h,
         hour, day_of_week,
         avg(ahead) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS target_24h_mean,
         temperature, relativehumidity
  FROM stage1
  WINDOW wf AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT station_id, timestamp, pm25, pm25_rolling_24h_mean, pm25_rolling_24h_var, pm25_lag_1h, pm25_lag_6h,
       pm25_lag_24h, hour, day_of_week, target_24h_mean
FROM feats WHERE pm25 IS NOT NULL AND pm25_rolling_24h_mean IS NOT NULL
