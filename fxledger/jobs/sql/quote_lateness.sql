-- Valid distinct raw rows per symbol, late rows and worst lateness in whole seconds.
WITH typed AS (
    SELECT DISTINCT file_name, symbol, date AS raw_date, rate AS raw_rate, landed_at,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date,
        CASE WHEN regexp_full_match(rate, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
             THEN try_cast(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
    FROM raw_quotes
), valid AS (
    SELECT symbol, CAST(floor((epoch_us(landed_at) - epoch_us(date)) / 1000000.0) AS BIGINT) AS lateness
    FROM typed
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL
      AND NOT isnan(rate) AND NOT isinf(rate) AND rate > 0
)
SELECT symbol, count(*) AS valid_rows, count(*) FILTER (WHERE lateness > 3600) AS late_rows,
       max(lateness) AS max_lateness_s
FROM valid GROUP BY symbol
