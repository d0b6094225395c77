-- Latest usable quotes more than 24 hours older than 2024-03-29 12:00:00.
WITH latest AS (
    SELECT symbol, max(date) AS date
    FROM spot_rates
    WHERE date <= TIMESTAMP '2024-03-29 12:00:00' AND rate > 0 AND NOT isnan(rate)
    GROUP BY symbol
)
SELECT symbol, date,
    (epoch_us(TIMESTAMP '2024-03-29 12:00:00') - epoch_us(date)) / 3600000000.0 AS hours_old
FROM latest
WHERE epoch_us(TIMESTAMP '2024-03-29 12:00:00') - epoch_us(date) > 24 * 3600000000
