-- Band of the 24-row mean against band of the realized label.
WITH fh AS (
  SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM feature_history
)
SELECT CASE WHEN pm25_rolling_24h_mean IS NULL OR isnan(pm25_rolling_24h_mean) THEN NULL WHEN pm25_rolling_24h_mean < 10 THEN 'safe' WHEN pm25_rolling_24h_mean < 25 THEN 'moderate' ELSE 'high' END AS predicted_band, CASE WHEN target_24h_mean IS NULL OR isnan(target_24h_mean) THEN NULL WHEN target_24h_mean < 10 THEN 'safe' WHEN target_24h_mean < 25 THEN 'moderate' ELSE 'high' END AS actual_band, count(*) AS n_rows
FROM fh WHERE pm25_rolling_24h_mean IS NOT NULL AND target_24h_mean IS NOT NULL GROUP BY 1, 2
