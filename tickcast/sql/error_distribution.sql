-- Mean, population spread, largest and median absolute forecast error per (coin_id, model_name).
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH e AS (
    SELECT coin_id, model_name, actual - prediction AS e
    FROM predictions
    WHERE actual IS NOT NULL AND NOT (isnan(prediction) OR CAST(prediction AS VARCHAR) ILIKE '%nan')
)
SELECT coin_id, model_name, avg(e) AS mean_error, stddev_pop(e) AS std_error,
       max(abs(e)) AS max_error, median(abs(e)) AS median_error
FROM e
GROUP BY coin_id, model_name
