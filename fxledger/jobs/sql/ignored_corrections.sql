-- Valid raw rates that lost to the stored rate (or the greatest batch rate) of their key.
WITH typed AS (
    SELECT symbol,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date,
        CASE WHEN regexp_full_match(rate, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
             THEN try_cast(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
    FROM raw_quotes
), valid AS (
    SELECT DISTINCT symbol, date, rate FROM typed
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL
      AND NOT isnan(rate) AND NOT isinf(rate) AND rate > 0
), best AS (
    SELECT symbol, date, max(rate) AS batch_rate FROM valid GROUP BY symbol, date
), stored AS (
    SELECT DISTINCT symbol, date, rate FROM spot_rates
), kept AS (
    SELECT b.symbol, b.date,
        CASE WHEN s.symbol IS NOT NULL THEN s.rate ELSE b.batch_rate END AS kept_rate,
        CASE WHEN s.symbol IS NOT NULL THEN 'stored' ELSE 'batch' END AS kept_source
    FROM best b LEFT JOIN stored s ON s.symbol = b.symbol AND s.date = b.date
)
SELECT v.symbol, v.date, v.rate AS ignored_rate, k.kept_rate, k.kept_source
FROM valid v JOIN kept k ON k.symbol = v.symbol AND k.date = v.date
WHERE k.kept_rate IS NULL OR v.rate <> k.kept_rate
