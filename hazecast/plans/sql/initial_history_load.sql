-- Labelled features of every backfill window of recorded answers, each window by itself; the newest window wins.
WITH RECURSIVE plan AS (
  SELECT s.sensor_id, s.station_id, lower(regexp_replace(s.parameter, '^\s+|\s+$', '', 'g')) AS parameter, w.mode, CAST(w.slice_no AS INTEGER) AS slice_no
  FROM sensors s CROSS JOIN (SELECT 'live' AS mode, 0 AS slice_no UNION ALL SELECT 'backfill', i FROM range(0, 36) r(i)) w
  WHERE lower(regexp_replace(s.parameter, '^\s+|\s+$', '', 'g')) IN ('pm25', 'temperature', 'relativehumidity')
),
answers AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
  FROM sensor_answers
  QUALIFY row_number() OVER (PARTITION BY sensor_id, mode, slice_no, page, attempt ORDER BY answer_id) = 1
),
taken AS (
  SELECT sensor_id, mode, slice_no, page, min(attempt) AS attempt, arg_min(body, attempt) AS body,
         arg_min(CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') ELSE 0 END, attempt) AS n_results
  FROM answers WHERE good AND attempt BETWEEN 1 AND 3 GROUP BY ALL
),
asked AS (
  SELECT sensor_id, mode, slice_no, 1 AS page FROM plan
  UNION ALL
  SELECT a.sensor_id, a.mode, a.slice_no, a.page + 1
  FROM asked a JOIN taken t USING (sensor_id, mode, slice_no, page) WHERE t.n_results >= 1000
),
entries AS (
  SELECT sensor_id, mode, slice_no, page, unnest(json_extract(body, '$.results[*]')) AS entry
  FROM asked JOIN taken USING (sensor_id, mode, slice_no, page) WHERE json_type(body, '$.results') = 'ARRAY'
),
instants AS (
  SELECT *, CASE WHEN json_type(entry, '$.period') = 'OBJECT' AND json_type(entry, '$.period.datetimeTo') = 'OBJECT'
                 THEN json_extract_string(entry, '$.period.datetimeTo.utc') END AS utc
  FROM entries
),
readings AS (
  SELECT * EXCLUDE (utc, entry), TRY_CAST(json_extract_string(entry, '$.value') AS DOUBLE) AS value,
         TRY_CAST(CASE WHEN regexp_matches(utc, '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(utc, 'Z$', '+00:00')
                       ELSE utc || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
  FROM instants WHERE regexp_matches(utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
),
wide AS (
  SELECT p.station_id, p.slice_no, r.ts AS timestamp,
         avg(value) FILTER (WHERE parameter = 'pm25') AS pm25,
         avg(value) FILTER (WHERE parameter = 'temperature') AS temperature,
         avg(value) FILTER (WHERE parameter = 'relativehumidity') AS relativehumidity
  FROM readings r JOIN plan p USING (sensor_id, mode, slice_no)
  WHERE mode = 'backfill' AND ts IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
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
best AS (
  SELECT * FROM feats WHERE pm25 IS NOT NULL AND pm25_rolling_24h_mean IS NOT NULL AND target_24h_mean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, timestamp ORDER BY slice_no) = 1
),
bodies AS (
  SELECT station_id, slice_no, json_extract(body, '$.hourly') AS h
  FROM (SELECT * FROM weather_answers WHERE mode = 'backfill'
        QUALIFY row_number() OVER (PARTITION BY station_id, slice_no ORDER BY answer_id) = 1)
  WHERE http_status = 200 AND json_valid(body)
),
served AS (
  SELECT * FROM bodies
  WHERE json_type(h, '$.time') = 'ARRAY' AND json_type(h, '$.wind_speed_10m') = 'ARRAY'
    AND json_type(h, '$.wind_direction_10m') = 'ARRAY' AND json_type(h, '$.surface_pressure') = 'ARRAY'
    AND json_array_length(h, '$.time') = json_array_length(h, '$.wind_speed_10m')
    AND json_array_length(h, '$.time') = json_array_length(h, '$.wind_direction_10m')
    AND json_array_length(h, '$.time') = json_array_length(h, '$.surface_pressure')
),
positions AS (SELECT *, unnest(range(0, CAST(json_array_length(h, '$.time') AS BIGINT))) AS i FROM served),
hours AS (
  SELECT station_id, slice_no, date_trunc('hour', TRY_CAST(h->'time'->>i AS TIMESTAMP)) AS hour_key,
         TRY_CAST(h->'wind_speed_10m'->>i AS DOUBLE) AS wind_speed, TRY_CAST(h->'wind_direction_10m'->>i AS DOUBLE) AS wind_direction,
         TRY_CAST(h->'surface_pressure'->>i AS DOUBLE) AS surface_pressure
  FROM positions
  QUALIFY row_number() OVER (PARTITION BY station_id, slice_no, hour_key ORDER BY i) = 1
)
SELECT f.* EXCLUDE (slice_no), x.surface_pressure, x.wind_speed, x.wind_direction,
       CASE WHEN s.station_id IS NULL OR coalesce(x.wind_speed, 0) + 1 = 0 THEN NULL ELSE f.pm25_lag_1h / (coalesce(x.wind_speed, 0) + 1) END AS pm25_wind_interaction,
       CASE WHEN s.station_id IS NOT NULL THEN coalesce(f.temperature, 0) * coalesce(f.relativehumidity, 0) END AS temp_humidity_interaction
FROM best f LEFT JOIN served s USING (station_id, slice_no)
LEFT JOIN hours x ON x.station_id = f.station_id AND x.slice_no = f.slice_no AND x.hour_key = date_trunc('hour', f.timestamp)
