-- Requests by method, endpoint and success, plus the grand total.
WITH s AS (
    SELECT method, endpoint, CASE WHEN status_code < 400 THEN 'success' ELSE 'error' END AS status, duration_s
    FROM api_requests
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT method, endpoint, status, count(*) AS requests,
       avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s
FROM s
GROUP BY method, endpoint, status
UNION ALL
SELECT NULL, NULL, NULL, count(*), avg(duration_s), max(duration_s)
FROM s
