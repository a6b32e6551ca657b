-- Successful and failed scoring requests per second in every 5-minute window starting at a whole minute.
WITH r AS (
    SELECT ts, status_code
    FROM api_requests
    WHERE endpoint IN ('/predict', '/predict/batch')
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), w AS (
    SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, status_code
    FROM (SELECT ts, status_code, unnest(range(5)) AS k FROM r)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (WHERE status_code < 400) AS successes,
       count(*) FILTER (WHERE status_code >= 400) AS errors,
       count(*) FILTER (WHERE status_code < 400) / 300.0 AS success_per_s,
       count(*) FILTER (WHERE status_code >= 400) / 300.0 AS error_per_s
FROM w
GROUP BY window_start
