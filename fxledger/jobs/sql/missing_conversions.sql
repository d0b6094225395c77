-- Non-dollar quote currencies with no usable X/USD or USD/X quote, per investor.
WITH usable AS (
    SELECT DISTINCT symbol FROM spot_rates
    WHERE date <= TIMESTAMP '2024-03-29 12:00:00' AND rate > 0 AND NOT isnan(rate)
)
SELECT DISTINCT p.investor_id, f.quote_currency AS currency
FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
WHERE p.asset_type = 'FX_SPOT' AND f.quote_currency <> 'USD'
  AND f.quote_currency || '/USD' NOT IN (SELECT symbol FROM usable)
  AND 'USD/' || f.quote_currency NOT IN (SELECT symbol FROM usable)
