-- Every served feature value with its feature's range and whether it falls outside.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH r AS (
    SELECT request_id, features
    FROM api_requests
    WHERE endpoint = '/predict' AND status_code = 200 AND features IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), v AS (
    SELECT request_id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS value
    FROM r
)
SELECT v.request_id, v.feature, v.value, f.lo, f.hi,
       coalesce(v.value < f.lo OR v.value > f.hi, false) AS out_of_range
FROM v LEFT JOIN feature_ranges f ON f.feature = v.feature
WHERE v.value IS NOT NULL AND NOT (isnan(v.value) OR CAST(v.value AS VARCHAR) ILIKE '%nan')
