-- Hourly close, high, low, volume and tick count per series; copies of a tick count once.
-- A NaN test that also matches NaN bit patterns isnan() misses: its text is 'nan' or '-nan'.
WITH t AS (
    SELECT tick_id, coin_id, vs_currency, timestamp,
           CASE WHEN (isnan(price) OR CAST(price AS VARCHAR) ILIKE '%nan') THEN NULL ELSE price END AS price,
           CASE WHEN (isnan(volume) OR CAST(volume AS VARCHAR) ILIKE '%nan') THEN NULL ELSE volume END AS volume
    FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id) = 1
)
SELECT coin_id, vs_currency, date_trunc('hour', timestamp) AS hour,
       (list(price ORDER BY timestamp DESC, tick_id DESC) FILTER (WHERE price IS NOT NULL))[1] AS close,
       max(price) AS high, min(price) AS low, sum(volume) AS volume, count(*) AS ticks
FROM t
GROUP BY coin_id, vs_currency, date_trunc('hour', timestamp)
