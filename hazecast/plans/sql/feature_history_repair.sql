-- One row per station and instant of the feature history, with windows, lags, label and interactions computed anew.
WITH merged AS (
  SELECT station_id, timestamp AT TIME ZONE 'UTC' AS timestamp,
         max(CASE WHEN NOT isnan(pm25) THEN pm25 END) AS pm25,
         max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature,
         max(CASE WHEN NOT isnan(relativehumidity) THEN relativehumidity END) AS relativehumidity,
         max(CASE WHEN NOT isnan(wind_speed) THEN wind_speed END) AS wind_speed,
         max(CASE WHEN NOT isnan(wind_direction) THEN wind_direction END) AS wind_direction,
         max(CASE WHEN NOT isnan(surface_pressure) THEN surface_pressure END) AS surface_pressure,
         max(CASE WHEN NOT isnan(pm25_wind_interaction) THEN pm25_wind_interaction END) IS NOT NULL AS had_wind, max(CASE WHEN NOT isnan(temp_humidity_interaction) THEN temp_humidity_interaction END) IS NOT NULL AS had_humidity
  FROM feature_history GROUP BY station_id, timestamp
),
stage1 AS (
  SELECT *,
         avg(pm25) OVER w24 AS pm25_rolling_24h_mean,
         coalesce(var_samp(pm25) OVER w24, 0.0) AS pm25_rolling_24h_var,
         lag(pm25, 1) OVER w AS raw1, lag(pm25, 6) OVER w AS raw6, lag(pm25, 24) OVER w AS raw24,
         lead(pm25, 24) OVER w AS ahead,
         CAST(hour(timestamp) AS INTEGER) AS hour,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week
  FROM merged
  WINDOW w AS (PARTITION BY station_id ORDER BY timestamp),
         w24 AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
feats AS (
  SELECT station_id, timestamp, pm25, pm25_rolling_24h_mean, pm25_rolling_24h_var,
         coalesce(raw1, first_value(raw1 IGNORE NULLS) OVER wf) AS pm25_lag_1h,
         coalesce(raw6, first_value(raw6 IGNORE NULLS) OVER wf) AS pm25_lag_6h,
         coalesce(raw24, first_value(raw24 IGNORE NULLS) OVER wf) AS pm25_lag_24h,
         hour, day_of_week, wind_speed, wind_direction, surface_pressure, had_wind, had_humidity,
         avg(ahead) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS target_24h_mean,
         temperature, relativehumidity
  FROM stage1
  WINDOW wf AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (had_wind, had_humidity),
       CASE WHEN had_wind AND coalesce(wind_speed, 0) + 1 <> 0 THEN pm25_lag_1h / (coalesce(wind_speed, 0) + 1) END AS pm25_wind_interaction,
       CASE WHEN had_humidity THEN coalesce(temperature, 0) * coalesce(relativehumidity, 0) END AS temp_humidity_interaction
FROM feats
