-- Count, mean, sample std, min, interpolated quartiles and max of each measure per series.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH v AS (
    SELECT coin_id, vs_currency, 'price' AS measure, price AS x FROM price_ticks
    UNION ALL SELECT coin_id, vs_currency, 'market_cap', market_cap FROM price_ticks
    UNION ALL SELECT coin_id, vs_currency, 'volume', volume FROM price_ticks
), c AS (
    SELECT coin_id, vs_currency, measure,
           CASE WHEN isnan(x) OR CAST(x AS VARCHAR) ILIKE '%nan' THEN NULL ELSE x END AS x
    FROM v
)
SELECT coin_id, vs_currency, measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM c
GROUP BY coin_id, vs_currency, measure
