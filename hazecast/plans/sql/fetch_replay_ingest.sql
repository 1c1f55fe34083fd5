-- The whole planned fetch against recorded answers: one row per page requested.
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
failures AS (
  SELECT a.*, k.k, x.http_status, coalesce(x.http_status IN (200, 429), true) AS doubles
  FROM asked a CROSS JOIN (SELECT unnest([1, 2, 3]) AS k) k
  LEFT JOIN taken t USING (sensor_id, mode, slice_no, page)
  LEFT JOIN answers x ON x.sensor_id = a.sensor_id AND x.mode = a.mode AND x.slice_no = a.slice_no AND x.page = a.page AND x.attempt = k.k
  WHERE k.k < coalesce(t.attempt, 4)
),
waits AS (
  SELECT *, CASE WHEN doubles THEN 2.0 * pow(2, coalesce(sum(CAST(doubles AS INTEGER)) OVER (
              PARTITION BY sensor_id, mode, slice_no, page ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) ELSE 2.0 END AS wait
  FROM failures
),
waited AS (
  SELECT sensor_id, mode, slice_no, page, sum(wait) AS wait_seconds, max(http_status) FILTER (WHERE k = 3) AS last_status
  FROM waits GROUP BY ALL
),
kept AS (SELECT sensor_id, mode, slice_no, page, count(*) AS n FROM readings WHERE ts IS NOT NULL GROUP BY ALL)
SELECT sensor_id, mode, slice_no, page, CAST(coalesce(t.attempt, 3) AS INTEGER) AS attempts,
       CAST(CASE WHEN t.attempt IS NULL THEN w.last_status ELSE 200 END AS INTEGER) AS http_status,
       t.attempt IS NOT NULL AS succeeded, coalesce(w.wait_seconds, 0.0) AS wait_seconds, t.n_results,
       CASE WHEN t.attempt IS NOT NULL THEN coalesce(k.n, 0) END AS n_readings, t.body
FROM asked LEFT JOIN taken t USING (sensor_id, mode, slice_no, page)
LEFT JOIN waited w USING (sensor_id, mode, slice_no, page) LEFT JOIN kept k USING (sensor_id, mode, slice_no, page)
