-- Last usable quote of each symbol on each UTC day.
SELECT symbol, CAST(date AS DATE) AS day, max(date) AS date, arg_max(rate, date) AS rate
FROM spot_rates WHERE rate > 0 AND NOT isnan(rate)
GROUP BY symbol, CAST(date AS DATE)
