-- Stored and new quotes over twice or under half the lower median of their symbol and month.
WITH typed AS (
    SELECT
        symbol,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date,
        CASE WHEN regexp_full_match(rate, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
             THEN try_cast(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
    FROM raw_quotes
), batch AS (
    SELECT symbol, date, max(rate) AS rate
    FROM typed
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL
      AND NOT isnan(rate) AND NOT isinf(rate) AND rate > 0
    GROUP BY symbol, date
), quotes AS (
    SELECT symbol, date, rate, 'stored' AS source
    FROM spot_rates WHERE rate > 0 AND NOT isnan(rate) AND NOT isinf(rate)
    UNION ALL
    SELECT b.*, 'new' FROM batch b
    WHERE NOT EXISTS (SELECT 1 FROM spot_rates s WHERE s.symbol = b.symbol AND s.date = b.date)
), usual AS (
    SELECT symbol, date_trunc('month', date) AS month, list_sort(list(rate))[(count(*) + 1) // 2] AS usual_rate
    FROM quotes GROUP BY ALL
)
SELECT q.symbol, q.date, q.rate, u.usual_rate, q.source
FROM quotes q JOIN usual u ON u.symbol = q.symbol AND u.month = date_trunc('month', q.date)
WHERE q.rate > 2 * u.usual_rate OR q.rate < u.usual_rate / 2
