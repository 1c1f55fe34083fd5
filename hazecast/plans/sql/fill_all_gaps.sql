-- Base measures filled from the latest earlier instant, else the earliest later one (largest value per instant).
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
),
per_instant AS (SELECT station_id, timestamp, max(pm25) AS pm25, max(temperature) AS temperature, max(relativehumidity) AS relativehumidity, max(wind_speed) AS wind_speed, max(wind_direction) AS wind_direction, max(surface_pressure) AS surface_pressure FROM fh GROUP BY station_id, timestamp),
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
         first_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_surface_pressure
  FROM per_instant),
filled_fh AS (
  SELECT f.* REPLACE (coalesce(f.pm25, d.prev_pm25, d.next_pm25) AS pm25, coalesce(f.temperature, d.prev_temperature, d.next_temperature) AS temperature, coalesce(f.relativehumidity, d.prev_relativehumidity, d.next_relativehumidity) AS relativehumidity, coalesce(f.wind_speed, d.prev_wind_speed, d.next_wind_speed) AS wind_speed, coalesce(f.wind_direction, d.prev_wind_direction, d.next_wind_direction) AS wind_direction, coalesce(f.surface_pressure, d.prev_surface_pressure, d.next_surface_pressure) AS surface_pressure)
  FROM fh f JOIN donors d ON f.station_id = d.station_id AND f.timestamp = d.timestamp
)
SELECT station_id, timestamp, pm25, temperature, relativehumidity, wind_speed, wind_direction, surface_pressure FROM filled_fh
