-- Unweighted means of the baseline fold metrics.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
),
per_instant AS (SELECT station_id, timestamp, max(pm25) AS pm25, max(temperature) AS temperature, max(relativehumidity) AS relativehumidity, max(wind_speed) AS wind_speed, max(wind_direction) AS wind_direction, max(surface_pressure) AS surface_pressure, max(pm25_rolling_24h_mean) AS pm25_rolling_24h_mean, max(pm25_rolling_24h_var) AS pm25_rolling_24h_var, max(pm25_lag_1h) AS pm25_lag_1h FROM fh GROUP BY station_id, timestamp),
donors AS (SELECT station_id, timestamp,
         last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pm25,
         first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pm25,
         last_value(temperature IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_temperature,
         first_value(temperature IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_temperature,
         last_value(relativehumidity IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_relativehumidity,
         first_value(relativehumidity IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_relativehumidity,
         last_value(wind_speed IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_wind_speed,
         first_value(wind_speed IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_wind_speed,
         last_value(wind_direction IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_wind_direction,
         first_value(wind_direction IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_wind_direction,
         last_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_surface_pressure,
         first_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_surface_pressure,
         last_value(pm25_rolling_24h_mean IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pm25_rolling_24h_mean,
         first_value(pm25_rolling_24h_mean IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pm25_rolling_24h_mean,
         last_value(pm25_rolling_24h_var IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pm25_rolling_24h_var,
         first_value(pm25_rolling_24h_var IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pm25_rolling_24h_var,
         last_value(pm25_lag_1h IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pm25_lag_1h,
         first_value(pm25_lag_1h IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_pm25_lag_1h
  FROM per_instant),
filled_fh AS (
  SELECT f.* REPLACE (coalesce(f.pm25, d.prev_pm25, d.next_pm25) AS pm25, coalesce(f.temperature, d.prev_temperature, d.next_temperature) AS temperature, coalesce(f.relativehumidity, d.prev_relativehumidity, d.next_relativehumidity) AS relativehumidity, coalesce(f.wind_speed, d.prev_wind_speed, d.next_wind_speed) AS wind_speed, coalesce(f.wind_direction, d.prev_wind_direction, d.next_wind_direction) AS wind_direction, coalesce(f.surface_pressure, d.prev_surface_pressure, d.next_surface_pressure) AS surface_pressure, coalesce(f.pm25_rolling_24h_mean, d.prev_pm25_rolling_24h_mean, d.next_pm25_rolling_24h_mean) AS pm25_rolling_24h_mean, coalesce(f.pm25_rolling_24h_var, d.prev_pm25_rolling_24h_var, d.next_pm25_rolling_24h_var) AS pm25_rolling_24h_var, coalesce(f.pm25_lag_1h, d.prev_pm25_lag_1h, d.next_pm25_lag_1h) AS pm25_lag_1h)
  FROM fh f JOIN donors d ON f.station_id = d.station_id AND f.timestamp = d.timestamp
),
tm AS (
  SELECT station_id, timestamp, pm25_rolling_24h_mean, pm25_rolling_24h_var, pm25_lag_1h, pm25_lag_6h, pm25_lag_24h,
         hour, day_of_week, temperature, relativehumidity, surface_pressure, wind_speed, wind_direction,
         CASE WHEN wind_speed + 1 = 0 THEN NULL ELSE pm25_lag_1h / (wind_speed + 1) END AS pm25_wind_interaction,
         temperature * relativehumidity AS temp_humidity_interaction,
         target_24h_mean
  FROM filled_fh
),
training AS (
  SELECT * FROM tm WHERE pm25_rolling_24h_mean IS NOT NULL AND pm25_rolling_24h_var IS NOT NULL AND pm25_lag_1h IS NOT NULL
    AND pm25_lag_6h IS NOT NULL AND pm25_lag_24h IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL
    AND temperature IS NOT NULL AND relativehumidity IS NOT NULL AND surface_pressure IS NOT NULL
    AND wind_speed IS NOT NULL AND wind_direction IS NOT NULL AND pm25_wind_interaction IS NOT NULL
    AND temp_humidity_interaction IS NOT NULL AND target_24h_mean IS NOT NULL
),
instants AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS pos FROM (SELECT DISTINCT timestamp FROM training)),
sizes AS (SELECT count(*) AS n, count(*) // 6 AS t FROM instants),
folds AS (SELECT CAST(f AS INTEGER) AS fold FROM range(1, 6) r(f)),
assigned AS (
  SELECT fo.fold, CASE WHEN i.pos < s.n - (6 - fo.fold) * s.t THEN 'train' ELSE 'test' END AS role, tr.*
  FROM training tr JOIN instants i ON tr.timestamp = i.timestamp CROSS JOIN sizes s CROSS JOIN folds fo
  WHERE s.t > 0 AND i.pos < s.n - (5 - fo.fold) * s.t
),
metrics AS (
  SELECT fold,
         count(*) FILTER (WHERE role = 'train') AS n_train,
         count(*) FILTER (WHERE role = 'test') AS n_test,
         avg(abs(target_24h_mean - pm25_rolling_24h_mean)) FILTER (WHERE role = 'test') AS mae,
         sqrt(avg((target_24h_mean - pm25_rolling_24h_mean) ^ 2) FILTER (WHERE role = 'test')) AS rmse,
         sum((target_24h_mean - pm25_rolling_24h_mean) ^ 2) FILTER (WHERE role = 'test') AS sse,
         var_pop(target_24h_mean) FILTER (WHERE role = 'test') * count(*) FILTER (WHERE role = 'test') AS sst
  FROM assigned GROUP BY fold
),
scored AS (
  SELECT fold, n_train, n_test, mae, rmse,
         CASE WHEN n_test < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
  FROM metrics
)
SELECT CAST(count(*) AS INTEGER) AS n_folds, (SELECT count(*) FROM training) AS n_train_rows,
       avg(mae) AS cv_mae_mean, avg(rmse) AS cv_rmse_mean, avg(r2) AS cv_r2_mean
FROM scored
