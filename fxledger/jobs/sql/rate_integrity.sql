-- Stored rate rows breaking key, length or value rules.
WITH g AS (
    SELECT symbol, date, count(*) AS n,
        count(*) FILTER (WHERE symbol IS NULL OR date IS NULL) AS null_key,
        count(*) FILTER (WHERE length(symbol) > 10) AS too_long,
        count(*) FILTER (WHERE rate IS NULL OR isnan(rate) OR isinf(rate) OR rate <= 0) AS bad_rate
    FROM spot_rates GROUP BY symbol, date
)
SELECT 'null_key' AS rule, symbol, date, null_key AS rows FROM g WHERE null_key > 0
UNION ALL SELECT 'too_long', symbol, date, too_long FROM g WHERE too_long > 0
UNION ALL SELECT 'duplicate_key', symbol, date, n FROM g WHERE n > 1
UNION ALL SELECT 'bad_rate', symbol, date, bad_rate FROM g WHERE bad_rate > 0
