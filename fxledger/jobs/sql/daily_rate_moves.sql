-- Day-on-day change of each symbol's closing usable quote.
WITH closes AS (
    SELECT symbol, CAST(date AS DATE) AS day, arg_max(rate, date) AS close
    FROM spot_rates WHERE rate > 0 AND NOT isnan(rate)
    GROUP BY symbol, CAST(date AS DATE)
)
SELECT symbol, day, close,
    lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close,
    close - lag(close) OVER (PARTITION BY symbol ORDER BY day) AS change,
    (close - lag(close) OVER (PARTITION BY symbol ORDER BY day)) / lag(close) OVER (PARTITION BY symbol ORDER BY day) * 100.0 AS change_pct
FROM closes
