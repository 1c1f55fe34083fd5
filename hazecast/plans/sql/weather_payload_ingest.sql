-- One row per hourly position of each usable successful weather body.
WITH ok AS (
  SELECT fetch_id, station_id, body FROM weather_fetches
  WHERE http_status = 200 AND json_valid(body)
),
arrays AS (
  SELECT fetch_id, station_id,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS ws,
         CAST(json_extract(body, '$.hourly.wind_direction_10m') AS DOUBLE[]) AS wd,
         CAST(json_extract(body, '$.hourly.surface_pressure') AS DOUBLE[]) AS sp
  FROM ok
  WHERE json_type(body, '$.hourly.time') = 'ARRAY' AND json_type(body, '$.hourly.wind_speed_10m') = 'ARRAY'
    AND json_type(body, '$.hourly.wind_direction_10m') = 'ARRAY' AND json_type(body, '$.hourly.surface_pressure') = 'ARRAY'
),
usable AS (SELECT * FROM arrays WHERE len(t) = len(ws) AND len(t) = len(wd) AND len(t) = len(sp))
SELECT fetch_id, station_id, try_strptime(unnest(t), '%Y-%m-%dT%H:%M') AS time, unnest(ws) AS wind_speed,
       unnest(wd) AS wind_direction, unnest(sp) AS surface_pressure
FROM usable
