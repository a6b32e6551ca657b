-- Gaps of over 25 minutes between consecutive distinct times of served predictions.
WITH t AS (
    SELECT DISTINCT ts FROM predictions WHERE request_id IS NOT NULL
), g AS (
    SELECT lag(ts) OVER (ORDER BY ts) AS silence_start, ts AS silence_end FROM t
)
SELECT silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS gap_s
FROM g
WHERE silence_start IS NOT NULL AND (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 > 1500
