-- Valuation headers, lines and details breaking key or reference rules.
SELECT DISTINCT table_name, rule, id FROM (
    SELECT 'portfolio_valuation' AS table_name, 'duplicate_id' AS rule, id FROM portfolio_valuation
        WHERE id IN (SELECT id FROM portfolio_valuation GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'portfolio_valuation', 'orphan_investor', id FROM portfolio_valuation
        WHERE investor_id NOT IN (SELECT id FROM investor WHERE id IS NOT NULL)
    UNION ALL SELECT 'portfolio_valuation', 'duplicate_snapshot', h.id FROM portfolio_valuation h
        JOIN (SELECT investor_id, valuation_date FROM portfolio_valuation GROUP BY ALL HAVING count(*) > 1) d
          ON d.investor_id = h.investor_id AND d.valuation_date = h.valuation_date
    UNION ALL SELECT 'position_valuation', 'duplicate_id', id FROM position_valuation
        WHERE id IN (SELECT id FROM position_valuation GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'position_valuation', 'orphan_header', id FROM position_valuation
        WHERE portfolio_valuation_id NOT IN (SELECT id FROM portfolio_valuation WHERE id IS NOT NULL)
    UNION ALL SELECT 'position_valuation', 'orphan_position', id FROM position_valuation
        WHERE position_id NOT IN (SELECT id FROM investor_position WHERE id IS NOT NULL)
    UNION ALL SELECT 'position_valuation', 'duplicate_line', v.id FROM position_valuation v
        JOIN (SELECT portfolio_valuation_id, position_id FROM position_valuation GROUP BY ALL HAVING count(*) > 1) d
          ON d.portfolio_valuation_id = v.portfolio_valuation_id AND d.position_id = v.position_id
    UNION ALL SELECT 'position_valuation', 'missing_detail', id FROM position_valuation
        WHERE id NOT IN (SELECT position_valuation_id FROM fx_spot_valuation_detail WHERE position_valuation_id IS NOT NULL)
    UNION ALL SELECT 'fx_spot_valuation_detail', 'duplicate_id', position_valuation_id FROM fx_spot_valuation_detail
        WHERE position_valuation_id IN (SELECT position_valuation_id FROM fx_spot_valuation_detail GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fx_spot_valuation_detail', 'orphan_detail', position_valuation_id FROM fx_spot_valuation_detail
        WHERE position_valuation_id NOT IN (SELECT id FROM position_valuation WHERE id IS NOT NULL)
)
