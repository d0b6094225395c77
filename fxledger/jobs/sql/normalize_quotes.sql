-- Raw quote text typed and labelled with the first broken rule.
WITH typed AS (
    SELECT
        file_name,
        symbol,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date,
        CASE WHEN regexp_full_match(rate, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
             THEN try_cast(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
    FROM raw_quotes
)
SELECT
    file_name, symbol, date, rate,
    CASE WHEN symbol IS NULL THEN 'missing_symbol'
         WHEN date IS NULL THEN 'bad_date'
         WHEN rate IS NULL OR isnan(rate) OR isinf(rate) THEN 'bad_rate'
         WHEN rate <= 0 THEN 'non_positive_rate' END AS reject_reason
FROM typed
