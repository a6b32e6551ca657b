-- Models per coin ranked by RMSE, ties by model name.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH g AS (
    SELECT coin_id, model_name, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse
    FROM predictions
    WHERE actual IS NOT NULL AND NOT (isnan(prediction) OR CAST(prediction AS VARCHAR) ILIKE '%nan')
    GROUP BY coin_id, model_name
)
SELECT coin_id, model_name, rmse,
       CAST(row_number() OVER (PARTITION BY coin_id ORDER BY rmse, model_name) AS INTEGER) AS rank
FROM g
