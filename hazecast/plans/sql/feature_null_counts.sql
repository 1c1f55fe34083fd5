-- Per station and model feature: rows and rows lacking the value.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT station_id, feature, CAST(position AS INTEGER) AS position, n_rows, n_null FROM (
SELECT station_id, 'pm25_rolling_24h_mean' AS feature, 1 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_rolling_24h_mean IS NULL OR isnan(pm25_rolling_24h_mean)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_rolling_24h_var' AS feature, 2 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_rolling_24h_var IS NULL OR isnan(pm25_rolling_24h_var)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_1h' AS feature, 3 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_lag_1h IS NULL OR isnan(pm25_lag_1h)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_6h' AS feature, 4 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_lag_6h IS NULL OR isnan(pm25_lag_6h)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_lag_24h' AS feature, 5 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_lag_24h IS NULL OR isnan(pm25_lag_24h)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'hour' AS feature, 6 AS position, count(*) AS n_rows, count(*) FILTER (WHERE hour IS NULL) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'day_of_week' AS feature, 7 AS position, count(*) AS n_rows, count(*) FILTER (WHERE day_of_week IS NULL) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'temperature' AS feature, 8 AS position, count(*) AS n_rows, count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'relativehumidity' AS feature, 9 AS position, count(*) AS n_rows, count(*) FILTER (WHERE relativehumidity IS NULL OR isnan(relativehumidity)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'surface_pressure' AS feature, 10 AS position, count(*) AS n_rows, count(*) FILTER (WHERE surface_pressure IS NULL OR isnan(surface_pressure)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'wind_speed' AS feature, 11 AS position, count(*) AS n_rows, count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'wind_direction' AS feature, 12 AS position, count(*) AS n_rows, count(*) FILTER (WHERE wind_direction IS NULL OR isnan(wind_direction)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'pm25_wind_interaction' AS feature, 13 AS position, count(*) AS n_rows, count(*) FILTER (WHERE pm25_wind_interaction IS NULL OR isnan(pm25_wind_interaction)) AS n_null FROM fh GROUP BY station_id
UNION ALL
SELECT station_id, 'temp_humidity_interaction' AS feature, 14 AS position, count(*) AS n_rows, count(*) FILTER (WHERE temp_humidity_interaction IS NULL OR isnan(temp_humidity_interaction)) AS n_null FROM fh GROUP BY station_id
)
