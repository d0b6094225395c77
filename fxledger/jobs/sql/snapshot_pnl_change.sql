-- Moves of lots valued in both of an investor's two newest snapshots.
WITH dates AS (
    SELECT investor_id, valuation_date,
        row_number() OVER (PARTITION BY investor_id ORDER BY valuation_date DESC) AS age
    FROM (SELECT DISTINCT investor_id, valuation_date FROM portfolio_valuation)
), lines AS (
    SELECT h.investor_id, pv.position_id, d.age,
        arg_max(pv.market_value_usd, pv.id) AS v, arg_max(pv.unrealized_pnl_usd, pv.id) AS p
    FROM position_valuation pv
    JOIN portfolio_valuation h ON h.id = pv.portfolio_valuation_id
    JOIN dates d ON d.investor_id = h.investor_id AND d.valuation_date = h.valuation_date AND d.age <= 2
    GROUP BY h.investor_id, pv.position_id, d.age
)
SELECT a.investor_id, a.position_id, d2.valuation_date AS previous_date, d1.valuation_date AS latest_date,
    CAST(a.v - b.v AS DECIMAL(21, 8)) AS value_change, CAST(a.p - b.p AS DECIMAL(21, 8)) AS pnl_change
FROM lines a
JOIN lines b ON b.investor_id = a.investor_id AND b.position_id = a.position_id AND b.age = 2
JOIN dates d1 ON d1.investor_id = a.investor_id AND d1.age = 1
JOIN dates d2 ON d2.investor_id = a.investor_id AND d2.age = 2
WHERE a.age = 1
