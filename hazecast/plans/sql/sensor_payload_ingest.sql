-- One landed reading per valid results entry of each successful sensor fetch.
WITH ok AS (SELECT * FROM sensor_fetches WHERE http_status = 200),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END AS entries
  FROM ok
),
entries AS (
  SELECT fetch_id, sensor_id, mode, slice_no, unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_no
  FROM parsed WHERE entries IS NOT NULL
),
judged AS (
  SELECT *, CASE WHEN coalesce(json_type(entry, '$.period'), '') <> 'OBJECT' THEN 'no_period'
                 WHEN coalesce(json_type(entry, '$.period.datetimeTo'), '') <> 'OBJECT' THEN 'bad_datetimeto'
                 WHEN CASE WHEN regexp_matches(json_extract_string(entry, '$.period.datetimeTo.utc'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$') THEN (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(entry, '$.period.datetimeTo.utc'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(json_extract_string(entry, '$.period.datetimeTo.utc'), 'Z$', '+00:00') ELSE json_extract_string(entry, '$.period.datetimeTo.utc') || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END IS NULL THEN 'no_utc' END AS reason,
         TRY_CAST(json_extract_string(entry, '$.value') AS DOUBLE) AS value,
         CASE WHEN regexp_matches(json_extract_string(entry, '$.period.datetimeTo.utc'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$') THEN (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(entry, '$.period.datetimeTo.utc'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(json_extract_string(entry, '$.period.datetimeTo.utc'), 'Z$', '+00:00') ELSE json_extract_string(entry, '$.period.datetimeTo.utc') || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS ts
  FROM entries
)
SELECT j.fetch_id, j.entry_no, j.sensor_id, lower(regexp_replace(s.parameter, '^\s+|\s+$', '', 'g')) AS parameter,
       j.mode, j.slice_no, j.ts, j.value
FROM judged j LEFT JOIN sensors s ON s.sensor_id = j.sensor_id
WHERE j.reason IS NULL
