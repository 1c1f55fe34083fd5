-- Station weather hours held more than once.
SELECT station_id, date_trunc('hour', time AT TIME ZONE 'UTC') AS hour, count(*) AS n_rows,
       min(issued_at) AT TIME ZONE 'UTC' AS first_issued, max(issued_at) AT TIME ZONE 'UTC' AS last_issued,
       min(wind_speed) AS min_wind_speed, max(wind_speed) AS max_wind_speed
FROM weather_hours GROUP BY 1, 2 HAVING count(*) >= 2
