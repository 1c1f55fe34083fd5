-- Per day of arrival: readings stored by day, readings without a valid period end, and repeated deliveries.
WITH typed AS (
  SELECT reading_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS landed_on,
         CASE WHEN regexp_matches(period_end, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$')
              THEN (TRY_CAST(CASE WHEN regexp_matches(period_end, '(Z|[+-]\d{2}:\d{2})$')
                                  THEN regexp_replace(period_end, 'Z$', '+00:00')
                                  ELSE period_end || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
         END AS ts
  FROM measurements
),
once AS (SELECT reading_id, min(landed_on) AS landed_on, min(ts) AS ts, count(*) AS n_input FROM typed GROUP BY reading_id)
SELECT landed_on, count(ts) AS n_stored, count(*) - count(ts) AS n_rejected, CAST(sum(n_input) - count(*) AS BIGINT) AS n_repeated,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS n_days
FROM once GROUP BY landed_on
