-- MAPE per (coin_id, model_name) over observations that are not zero.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
SELECT coin_id, model_name, count(*) FILTER (WHERE actual <> 0) AS n_nonzero,
       100 * avg(abs(actual - prediction) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM predictions
WHERE actual IS NOT NULL AND NOT (isnan(prediction) OR CAST(prediction AS VARCHAR) ILIKE '%nan')
GROUP BY coin_id, model_name
