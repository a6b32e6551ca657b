-- Cumulative latency buckets per (method, endpoint) with the sum and count of durations.
WITH r AS (
    SELECT method, endpoint, duration_s
    FROM api_requests
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), g AS (
    SELECT method, endpoint, sum(duration_s) AS duration_sum, count(*) AS count, list(duration_s) AS durations
    FROM r
    GROUP BY method, endpoint
), u AS (
    SELECT method, endpoint, duration_sum, count, durations,
           unnest([0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 10.0, 'inf'::DOUBLE]) AS le
    FROM g
)
SELECT method, endpoint, le,
       CAST(len(list_filter(durations, lambda d: d <= le)) AS BIGINT) AS cumulative,
       duration_sum, count
FROM u
