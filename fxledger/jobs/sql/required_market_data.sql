-- Distinct (investor, symbol, quote currency) of the FX lots.
SELECT DISTINCT p.investor_id, p.symbol, f.quote_currency
FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
WHERE p.asset_type = 'FX_SPOT'
