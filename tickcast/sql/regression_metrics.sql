-- Error metrics per (coin_id, model_name) over predictions with an observed value.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH e AS (
    SELECT coin_id, model_name, actual AS y, actual - prediction AS e,
           avg(actual) OVER (PARTITION BY coin_id, model_name) AS ybar
    FROM predictions
    WHERE actual IS NOT NULL AND NOT (isnan(prediction) OR CAST(prediction AS VARCHAR) ILIKE '%nan')
)
SELECT coin_id, model_name, count(*) AS n,
       sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae,
       CASE WHEN min(y) = max(y) THEN (CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum(e * e) / sum((y - ybar) * (y - ybar)) END AS r2,
       100 * avg(abs(e) / greatest(abs(y), 2.2e-16)) AS mape
FROM e
GROUP BY coin_id, model_name
