-- Lot valuations of each investor's newest snapshot with lot and FX details.
WITH newest AS (
    SELECT investor_id, max(valuation_date) AS d FROM portfolio_valuation GROUP BY investor_id
), heads AS (
    SELECT h.id, h.valuation_date FROM portfolio_valuation h
    JOIN newest n ON n.investor_id = h.investor_id AND n.d = h.valuation_date
)
SELECT pv.id AS valuation_id, p.investor_id, p.symbol, h.valuation_date, f.base_currency, f.quote_currency,
    f.position_amount, d.current_rate, pv.market_value_usd, pv.unrealized_pnl_usd
FROM position_valuation pv
JOIN heads h ON h.id = pv.portfolio_valuation_id
JOIN investor_position p ON p.id = pv.position_id AND p.asset_type = 'FX_SPOT'
JOIN fx_spot_position f ON f.position_id = p.id
JOIN fx_spot_valuation_detail d ON d.position_valuation_id = pv.id
