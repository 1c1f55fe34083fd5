-- Per station and core parameter: declared sensors and reported values.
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
readings AS (
  SELECT * FROM typed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
),
params AS (SELECT unnest(['pm25', 'temperature', 'relativehumidity']) AS parameter),
stations AS (SELECT station_id FROM sensors UNION SELECT station_id FROM readings),
declared AS (
  SELECT station_id, lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) AS parameter, count(*) AS n
  FROM sensors GROUP BY 1, 2
),
reported AS (SELECT station_id, parameter, count(*) AS n FROM readings WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT s.station_id, p.parameter, coalesce(d.n, 0) AS n_sensors, coalesce(r.n, 0) AS n_values,
       coalesce(d.n, 0) > 0 AS declared, coalesce(r.n, 0) > 0 AS reporting
FROM stations s CROSS JOIN params p
LEFT JOIN declared d ON d.station_id = s.station_id AND d.parameter = p.parameter
LEFT JOIN reported r ON r.station_id = s.station_id AND r.parameter = p.parameter
