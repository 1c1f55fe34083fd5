-- Landed rows by how the period end is written.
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
classed AS (
  SELECT m.station_id,
         CASE WHEN m.period_end IS NULL THEN 'null'
              WHEN NOT regexp_matches(m.period_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
                   OR TRY_CAST(CASE WHEN regexp_matches(m.period_end, '(Z|[+-]\d{2}:\d{2})$')
                                    THEN regexp_replace(m.period_end, 'Z$', '+00:00')
                                    ELSE m.period_end || '+00:00' END AS TIMESTAMPTZ) IS NULL THEN 'invalid'
              WHEN m.period_end LIKE '%Z' THEN 'utc_z'
              WHEN m.period_end LIKE '%+00:00' OR m.period_end LIKE '%-00:00' THEN 'utc_offset'
              WHEN regexp_matches(m.period_end, '[+-]\d{2}:\d{2}$') THEN 'other_offset'
              ELSE 'no_zone' END AS format
  FROM measurements m
)
SELECT format, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations FROM classed GROUP BY format
