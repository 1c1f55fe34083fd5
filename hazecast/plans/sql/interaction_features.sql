-- Interactions recomputed with missing wind, temperature and humidity counted as 0.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT station_id, timestamp,
       CASE WHEN coalesce(wind_speed, 0) + 1 = 0 THEN NULL ELSE pm25_lag_1h / (coalesce(wind_speed, 0) + 1) END AS pm25_wind_interaction,
       coalesce(temperature, 0) * coalesce(relativehumidity, 0) AS temp_humidity_interaction
FROM fh
