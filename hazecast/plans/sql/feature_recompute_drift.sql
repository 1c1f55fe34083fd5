-- Stored feature rows against features recomputed from all readings, per station and feature.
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
),
weather AS (
  SELECT station_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS hour_key,
         CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(wind_direction AS DOUBLE) AS wind_direction,
         CAST(surface_pressure AS DOUBLE) AS surface_pressure
  FROM weather_hours
  QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', time AT TIME ZONE 'UTC') ORDER BY issued_at DESC, wind_speed DESC NULLS LAST) = 1
),
recomputed AS (
SELECT f.station_id, f.timestamp, f.pm25, f.pm25_rolling_24h_mean, f.pm25_rolling_24h_var, f.pm25_lag_1h,
       f.pm25_lag_6h, f.pm25_lag_24h, f.target_24h_mean, f.temperature, f.relativehumidity, f.hour, f.day_of_week,
       x.surface_pressure, x.wind_speed, x.wind_direction,
       CASE WHEN coalesce(x.wind_speed, 0) + 1 = 0 THEN NULL ELSE f.pm25_lag_1h / (coalesce(x.wind_speed, 0) + 1) END AS pm25_wind_interaction,
       coalesce(f.temperature, 0) * coalesce(f.relativehumidity, 0) AS temp_humidity_interaction
FROM feats f LEFT JOIN weather x ON f.station_id = x.station_id AND date_trunc('hour', f.timestamp) = x.hour_key
WHERE f.pm25 IS NOT NULL AND f.pm25_rolling_24h_mean IS NOT NULL
),
stored AS (SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history),
pairs AS (
  SELECT s.station_id, CAST(s.pm25 AS DOUBLE) AS s_pm25, CAST(r.pm25 AS DOUBLE) AS r_pm25, CAST(s.pm25_rolling_24h_mean AS DOUBLE) AS s_pm25_rolling_24h_mean, CAST(r.pm25_rolling_24h_mean AS DOUBLE) AS r_pm25_rolling_24h_mean, CAST(s.pm25_rolling_24h_var AS DOUBLE) AS s_pm25_rolling_24h_var, CAST(r.pm25_rolling_24h_var AS DOUBLE) AS r_pm25_rolling_24h_var, CAST(s.pm25_lag_1h AS DOUBLE) AS s_pm25_lag_1h, CAST(r.pm25_lag_1h AS DOUBLE) AS r_pm25_lag_1h, CAST(s.pm25_lag_6h AS DOUBLE) AS s_pm25_lag_6h, CAST(r.pm25_lag_6h AS DOUBLE) AS r_pm25_lag_6h, CAST(s.pm25_lag_24h AS DOUBLE) AS s_pm25_lag_24h, CAST(r.pm25_lag_24h AS DOUBLE) AS r_pm25_lag_24h, CAST(s.target_24h_mean AS DOUBLE) AS s_target_24h_mean, CAST(r.target_24h_mean AS DOUBLE) AS r_target_24h_mean, CAST(s.temperature AS DOUBLE) AS s_temperature, CAST(r.temperature AS DOUBLE) AS r_temperature, CAST(s.relativehumidity AS DOUBLE) AS s_relativehumidity, CAST(r.relativehumidity AS DOUBLE) AS r_relativehumidity, CAST(s.hour AS DOUBLE) AS s_hour, CAST(r.hour AS DOUBLE) AS r_hour, CAST(s.day_of_week AS DOUBLE) AS s_day_of_week, CAST(r.day_of_week AS DOUBLE) AS r_day_of_week, CAST(s.surface_pressure AS DOUBLE) AS s_surface_pressure, CAST(r.surface_pressure AS DOUBLE) AS r_surface_pressure, CAST(s.wind_speed AS DOUBLE) AS s_wind_speed, CAST(r.wind_speed AS DOUBLE) AS r_wind_speed, CAST(s.wind_direction AS DOUBLE) AS s_wind_direction, CAST(r.wind_direction AS DOUBLE) AS r_wind_direction, CAST(s.pm25_wind_interaction AS DOUBLE) AS s_pm25_wind_interaction, CAST(r.pm25_wind_interaction AS DOUBLE) AS r_pm25_wind_interaction, CAST(s.temp_humidity_interaction AS DOUBLE) AS s_temp_humidity_interaction, CAST(r.temp_humidity_interaction AS DOUBLE) AS r_temp_humidity_interaction
  FROM stored s JOIN recomputed r ON s.station_id = r.station_id AND s.timestamp = r.timestamp
)
SELECT station_id, 'pm25' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25 IS NULL) <> (r_pm25 IS NULL) OR abs(s_pm25 - r_pm25) > 1e-6) AS n_differ,
       max(abs(s_pm25 - r_pm25)) AS max_abs_diff, avg(abs(s_pm25 - r_pm25)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_rolling_24h_mean' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_rolling_24h_mean IS NULL) <> (r_pm25_rolling_24h_mean IS NULL) OR abs(s_pm25_rolling_24h_mean - r_pm25_rolling_24h_mean) > 1e-6) AS n_differ,
       max(abs(s_pm25_rolling_24h_mean - r_pm25_rolling_24h_mean)) AS max_abs_diff, avg(abs(s_pm25_rolling_24h_mean - r_pm25_rolling_24h_mean)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_rolling_24h_var' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_rolling_24h_var IS NULL) <> (r_pm25_rolling_24h_var IS NULL) OR abs(s_pm25_rolling_24h_var - r_pm25_rolling_24h_var) > 1e-6) AS n_differ,
       max(abs(s_pm25_rolling_24h_var - r_pm25_rolling_24h_var)) AS max_abs_diff, avg(abs(s_pm25_rolling_24h_var - r_pm25_rolling_24h_var)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_1h' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_lag_1h IS NULL) <> (r_pm25_lag_1h IS NULL) OR abs(s_pm25_lag_1h - r_pm25_lag_1h) > 1e-6) AS n_differ,
       max(abs(s_pm25_lag_1h - r_pm25_lag_1h)) AS max_abs_diff, avg(abs(s_pm25_lag_1h - r_pm25_lag_1h)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_6h' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_lag_6h IS NULL) <> (r_pm25_lag_6h IS NULL) OR abs(s_pm25_lag_6h - r_pm25_lag_6h) > 1e-6) AS n_differ,
       max(abs(s_pm25_lag_6h - r_pm25_lag_6h)) AS max_abs_diff, avg(abs(s_pm25_lag_6h - r_pm25_lag_6h)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_24h' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_lag_24h IS NULL) <> (r_pm25_lag_24h IS NULL) OR abs(s_pm25_lag_24h - r_pm25_lag_24h) > 1e-6) AS n_differ,
       max(abs(s_pm25_lag_24h - r_pm25_lag_24h)) AS max_abs_diff, avg(abs(s_pm25_lag_24h - r_pm25_lag_24h)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'target_24h_mean' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_target_24h_mean IS NULL) <> (r_target_24h_mean IS NULL) OR abs(s_target_24h_mean - r_target_24h_mean) > 1e-6) AS n_differ,
       max(abs(s_target_24h_mean - r_target_24h_mean)) AS max_abs_diff, avg(abs(s_target_24h_mean - r_target_24h_mean)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'temperature' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_temperature IS NULL) <> (r_temperature IS NULL) OR abs(s_temperature - r_temperature) > 1e-6) AS n_differ,
       max(abs(s_temperature - r_temperature)) AS max_abs_diff, avg(abs(s_temperature - r_temperature)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'relativehumidity' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_relativehumidity IS NULL) <> (r_relativehumidity IS NULL) OR abs(s_relativehumidity - r_relativehumidity) > 1e-6) AS n_differ,
       max(abs(s_relativehumidity - r_relativehumidity)) AS max_abs_diff, avg(abs(s_relativehumidity - r_relativehumidity)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'hour' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_hour IS NULL) <> (r_hour IS NULL) OR abs(s_hour - r_hour) > 1e-6) AS n_differ,
       max(abs(s_hour - r_hour)) AS max_abs_diff, avg(abs(s_hour - r_hour)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'day_of_week' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_day_of_week IS NULL) <> (r_day_of_week IS NULL) OR abs(s_day_of_week - r_day_of_week) > 1e-6) AS n_differ,
       max(abs(s_day_of_week - r_day_of_week)) AS max_abs_diff, avg(abs(s_day_of_week - r_day_of_week)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'surface_pressure' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_surface_pressure IS NULL) <> (r_surface_pressure IS NULL) OR abs(s_surface_pressure - r_surface_pressure) > 1e-6) AS n_differ,
       max(abs(s_surface_pressure - r_surface_pressure)) AS max_abs_diff, avg(abs(s_surface_pressure - r_surface_pressure)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'wind_speed' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_wind_speed IS NULL) <> (r_wind_speed IS NULL) OR abs(s_wind_speed - r_wind_speed) > 1e-6) AS n_differ,
       max(abs(s_wind_speed - r_wind_speed)) AS max_abs_diff, avg(abs(s_wind_speed - r_wind_speed)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'wind_direction' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_wind_direction IS NULL) <> (r_wind_direction IS NULL) OR abs(s_wind_direction - r_wind_direction) > 1e-6) AS n_differ,
       max(abs(s_wind_direction - r_wind_direction)) AS max_abs_diff, avg(abs(s_wind_direction - r_wind_direction)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_wind_interaction' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_pm25_wind_interaction IS NULL) <> (r_pm25_wind_interaction IS NULL) OR abs(s_pm25_wind_interaction - r_pm25_wind_interaction) > 1e-6) AS n_differ,
       max(abs(s_pm25_wind_interaction - r_pm25_wind_interaction)) AS max_abs_diff, avg(abs(s_pm25_wind_interaction - r_pm25_wind_interaction)) AS mean_abs_diff
FROM pairs GROUP BY station_id
UNION ALL
SELECT station_id, 'temp_humidity_interaction' AS feature, count(*) AS n_shared,
       count(*) FILTER (WHERE (s_temp_humidity_interaction IS NULL) <> (r_temp_humidity_interaction IS NULL) OR abs(s_temp_humidity_interaction - r_temp_humidity_interaction) > 1e-6) AS n_differ,
       max(abs(s_temp_humidity_interaction - r_temp_humidity_interaction)) AS max_abs_diff, avg(abs(s_temp_humidity_interaction - r_temp_humidity_interaction)) AS mean_abs_diff
FROM pairs GROUP BY station_id
