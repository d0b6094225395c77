-- Newest usable stored quote per symbol at 2024-03-29 12:00:00.
SELECT symbol, max(date) AS date, arg_max(rate, date) AS rate
FROM spot_rates
WHERE date <= TIMESTAMP '2024-03-29 12:00:00' AND rate > 0 AND NOT isnan(rate)
GROUP BY symbol
