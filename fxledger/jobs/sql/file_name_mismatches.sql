-- Records whose file name differs from KEY_<yyyyMMddHHmmss + 6 digits>.json of their content.
WITH typed AS (
    SELECT file_name, symbol, date AS raw_date,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS date
    FROM raw_quotes
)
SELECT DISTINCT file_name, symbol, raw_date AS date,
    replace(symbol, '/', '_') || '_' || strftime(date, '%Y%m%d%H%M%S%f') || '.json' AS expected_name
FROM typed
WHERE symbol IS NOT NULL AND date IS NOT NULL
  AND file_name <> replace(symbol, '/', '_') || '_' || strftime(date, '%Y%m%d%H%M%S%f') || '.json'
