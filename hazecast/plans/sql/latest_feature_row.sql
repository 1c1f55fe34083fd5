-- Every stored row at its station's newest timestamp.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT * FROM fh QUALIFY rank() OVER (PARTITION BY station_id ORDER BY timestamp DESC) = 1
