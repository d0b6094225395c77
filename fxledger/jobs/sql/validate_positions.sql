-- Each submitted lot with its first broken rule, or its parsed amounts.
WITH v AS (
    SELECT *,
        CASE WHEN full_name IS NULL OR symbol IS NULL OR base_currency IS NULL OR quote_currency IS NULL
                  OR position_amount IS NULL OR entry_rate IS NULL OR position_date IS NULL THEN 'missing_field'
             WHEN length(base_currency) <> 3 OR length(quote_currency) <> 3 THEN 'bad_currency'
             WHEN symbol <> upper(base_currency) || '/' || upper(quote_currency) THEN 'symbol_mismatch'
             WHEN NOT regexp_full_match(position_amount, '-?\d{1,12}(\.\d{1,8})?') THEN 'bad_amount'
             WHEN NOT regexp_full_match(entry_rate, '-?\d{1,12}(\.\d{1,8})?') THEN 'bad_entry_rate'
        END AS reject_reason
    FROM position_requests
)
SELECT request_id, symbol, upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency,
    CASE WHEN reject_reason IS NULL THEN CAST(position_amount AS DECIMAL(20, 8)) END AS position_amount,
    CASE WHEN reject_reason IS NULL THEN CAST(entry_rate AS DECIMAL(20, 8)) END AS entry_rate,
    reject_reason
FROM v
