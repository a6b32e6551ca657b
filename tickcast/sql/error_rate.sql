-- Failed share of all requests in every 5-minute window starting at a whole minute.
WITH r AS (
    SELECT ts, status_code
    FROM api_requests
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), w AS (
    SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, status_code
    FROM (SELECT ts, status_code, unnest(range(5)) AS k FROM r)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 400) AS failed,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate
FROM w
GROUP BY window_start
