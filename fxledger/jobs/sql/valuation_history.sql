-- Stored totals per investor over time with the change from the previous snapshot.
WITH snap AS (
    SELECT investor_id, valuation_date, arg_max(total_value_usd, id) AS total_value_usd
    FROM portfolio_valuation GROUP BY investor_id, valuation_date
)
SELECT investor_id, valuation_date,
    CAST(row_number() OVER (PARTITION BY investor_id ORDER BY valuation_date) AS INTEGER) AS snapshot_no,
    total_value_usd,
    CAST(total_value_usd - lag(total_value_usd) OVER (PARTITION BY investor_id ORDER BY valuation_date) AS DECIMAL(21, 8)) AS change_usd
FROM snap
