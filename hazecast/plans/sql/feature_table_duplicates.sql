-- Feature-table keys held more than once.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT station_id, timestamp, count(*) AS n_rows, count(DISTINCT fh) AS n_distinct,
       min(pm25_rolling_24h_mean) AS min_mean, max(pm25_rolling_24h_mean) AS max_mean
FROM fh GROUP BY station_id, timestamp HAVING count(*) >= 2
