-- Headers whose total differs from their lines, with no lines, or with lines lacking details.
WITH lines AS (
    SELECT pv.portfolio_valuation_id AS hid,
        CAST(sum(pv.market_value_usd) AS DECIMAL(30, 8)) AS lines_total, count(*) AS line_count,
        count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM fx_spot_valuation_detail d WHERE d.position_valuation_id = pv.id)) AS missing_details
    FROM position_valuation pv GROUP BY pv.portfolio_valuation_id
)
SELECT h.id AS portfolio_valuation_id, h.investor_id, h.total_value_usd AS stored_total,
    coalesce(l.lines_total, CAST(0 AS DECIMAL(30, 8))) AS lines_total,
    coalesce(l.line_count, 0) AS line_count, coalesce(l.missing_details, 0) AS missing_details
FROM portfolio_valuation h LEFT JOIN lines l ON l.hid = h.id
WHERE h.total_value_usd <> coalesce(l.lines_total, 0) OR coalesce(l.line_count, 0) = 0
   OR coalesce(l.missing_details, 0) > 0
