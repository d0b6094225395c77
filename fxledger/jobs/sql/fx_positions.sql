-- FX_SPOT positions joined to their FX rows.
SELECT p.id, p.investor_id, p.symbol, p.position_date, f.base_currency, f.quote_currency,
    f.position_amount, f.entry_rate
FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
WHERE p.asset_type = 'FX_SPOT'
