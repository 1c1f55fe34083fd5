-- Retry accounting per sensor request window.
WITH steps AS (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id, mode, slice_no ORDER BY requested_at, fetch_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY' THEN json_array_length(json_extract(body, '$.results')) END AS n_res
  FROM sensor_fetches
),
waits AS (
  SELECT *, CASE WHEN http_status = 200 THEN 0.0
                 WHEN http_status IS NULL OR http_status = 429 THEN
                   2.0 * pow(2, coalesce(sum(CASE WHEN http_status IS NULL OR http_status = 429 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY sensor_id, mode, slice_no, seg ORDER BY requested_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                 ELSE 2.0 END AS wait
  FROM steps
)
SELECT sensor_id, mode, slice_no, CAST(count(*) AS INTEGER) AS attempts,
       arg_max(http_status, (requested_at, fetch_id)) AS final_status,
       bool_or(coalesce(http_status = 200, false)) AS succeeded,
       CAST(sum(wait) AS DOUBLE) AS wait_seconds,
       CAST(arg_max(n_res, (requested_at, fetch_id)) FILTER (WHERE n_res IS NOT NULL) AS INTEGER) AS n_results,
       arg_max(n_res, (requested_at, fetch_id)) FILTER (WHERE n_res IS NOT NULL) = 1000 AS full_page
FROM waits GROUP BY sensor_id, mode, slice_no
