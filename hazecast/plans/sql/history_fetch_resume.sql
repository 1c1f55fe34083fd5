-- Planned windows: answered by an earlier fetch, or fetched from recorded answers as far as they go.
WITH RECURSIVE plan AS (
  SELECT s.sensor_id, s.station_id, lower(regexp_replace(s.parameter, '^\s+|\s+$', '', 'g')) AS parameter, w.mode, CAST(w.slice_no AS INTEGER) AS slice_no
  FROM sensors s CROSS JOIN (SELECT 'live' AS mode, 0 AS slice_no UNION ALL SELECT 'backfill', i FROM range(0, 36) r(i)) w
  WHERE lower(regexp_replace(s.parameter, '^\s+|\s+$', '', 'g')) IN ('pm25', 'temperature', 'relativehumidity')
),
earlier AS (
  SELECT sensor_id, mode, slice_no, arg_max(body, (requested_at, fetch_id)) AS body
  FROM sensor_fetches
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND
        (json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') < 1000) ELSE false END
  GROUP BY ALL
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
  SELECT sensor_id, mode, slice_no, 1 AS page FROM plan ANTI JOIN earlier USING (sensor_id, mode, slice_no)
  UNION ALL
  SELECT a.sensor_id, a.mode, a.slice_no, a.page + 1
  FROM asked a JOIN taken t USING (sensor_id, mode, slice_no, page) WHERE t.n_results >= 1000
),
bodies AS (
  SELECT sensor_id, mode, slice_no, body FROM asked JOIN taken USING (sensor_id, mode, slice_no, page)
  UNION ALL SELECT sensor_id, mode, slice_no, body FROM earlier
),
entries AS (
  SELECT sensor_id, mode, slice_no, unnest(json_extract(body, '$.results[*]')) AS entry
  FROM bodies WHERE json_type(body, '$.results') = 'ARRAY'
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
requests AS (
  SELECT sensor_id, mode, slice_no, sum(coalesce(t.attempt, 3)) AS n, bool_and(t.attempt IS NOT NULL) AS good
  FROM asked LEFT JOIN taken t USING (sensor_id, mode, slice_no, page) GROUP BY ALL
),
kept AS (SELECT sensor_id, mode, slice_no, count(*) AS n FROM readings WHERE ts IS NOT NULL GROUP BY ALL)
SELECT sensor_id, mode, slice_no, CASE WHEN r.good IS NULL THEN 'answered' WHEN r.good THEN 'fetched' ELSE 'failed' END AS state,
       CAST(coalesce(r.n, 0) AS INTEGER) AS n_requests, coalesce(k.n, 0) AS n_readings
FROM plan LEFT JOIN requests r USING (sensor_id, mode, slice_no) LEFT JOIN kept k USING (sensor_id, mode, slice_no)
