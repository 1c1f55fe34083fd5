-- Risk band of each stored PM2.5 value and of its label.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT station_id, timestamp, pm25, CASE WHEN pm25 IS NULL OR isnan(pm25) THEN NULL WHEN pm25 < 10 THEN 'safe' WHEN pm25 < 25 THEN 'moderate' ELSE 'high' END AS band, CASE WHEN target_24h_mean IS NULL OR isnan(target_24h_mean) THEN NULL WHEN target_24h_mean < 10 THEN 'safe' WHEN target_24h_mean < 25 THEN 'moderate' ELSE 'high' END AS label_band FROM fh
