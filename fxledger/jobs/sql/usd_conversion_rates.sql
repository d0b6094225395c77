-- Dollar rate per currency from the newer of X/USD and USD/X (direct on a tie), plus USD.
WITH latest AS (
    SELECT symbol, max(date) AS date, arg_max(rate, date) AS rate
    FROM spot_rates
    WHERE date <= TIMESTAMP '2024-03-29 12:00:00' AND rate > 0 AND NOT isnan(rate)
    GROUP BY symbol
), pairs AS (
    SELECT symbol, date, rate, split_part(symbol, '/', 1) AS base, split_part(symbol, '/', 2) AS quote
    FROM latest WHERE len(string_split(symbol, '/')) = 2
), cand AS (
    SELECT base AS currency, rate AS usd_rate, symbol, date, 1 AS direct
    FROM pairs WHERE quote = 'USD' AND base <> 'USD'
    UNION ALL
    SELECT quote, 1.0 / rate, symbol, date, 0 FROM pairs WHERE base = 'USD' AND quote <> 'USD'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY date DESC, direct DESC) AS rn FROM cand
)
SELECT currency, usd_rate, symbol AS source_symbol, date FROM ranked WHERE rn = 1
UNION ALL
SELECT 'USD', 1.0, NULL, NULL
