-- Stored PM2.5 over the 14 days before each station's newest row.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT station_id, timestamp, pm25 FROM fh
QUALIFY timestamp > max(timestamp) OVER (PARTITION BY station_id) - INTERVAL 14 DAY
