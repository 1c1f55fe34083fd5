-- Landed rows per station and clean parameter: repeats, bad period ends, null, NaN and negative values.
WITH typed AS (
  SELECT reading_id, station_id, sensor_id,
         lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) AS parameter,
         CASE WHEN regexp_matches(period_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
              THEN (TRY_CAST(CASE WHEN regexp_matches(period_end, '(Z|[+-]\d{2}:\d{2})$')
                                  THEN regexp_replace(period_end, 'Z$', '+00:00')
                                  ELSE period_end || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
         END AS ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         received_at AT TIME ZONE 'UTC' AS received_at
  FROM measurements
),
raw AS (
  SELECT m.station_id, lower(regexp_replace(m.parameter, '^\s+|\s+$', '', 'g')) AS parameter, m.reading_id, m.value,
         CASE WHEN regexp_matches(m.period_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
              THEN (TRY_CAST(CASE WHEN regexp_matches(m.period_end, '(Z|[+-]\d{2}:\d{2})$')
                                  THEN regexp_replace(m.period_end, 'Z$', '+00:00')
                                  ELSE m.period_end || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS ts
  FROM measurements m
)
SELECT station_id, parameter, count(*) AS n_rows, count(*) - count(DISTINCT reading_id) AS n_repeated,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_time, count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE isnan(value)) AS n_nan_value, count(*) FILTER (WHERE value < 0 AND NOT isnan(value)) AS n_negative,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM raw GROUP BY station_id, parameter
