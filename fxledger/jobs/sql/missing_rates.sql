-- Held symbols without a usable quote at 2024-03-29 12:00:00, per investor.
SELECT DISTINCT p.investor_id, p.symbol
FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
WHERE p.asset_type = 'FX_SPOT'
  AND NOT EXISTS (
      SELECT 1 FROM spot_rates r
      WHERE r.symbol = p.symbol AND r.date <= TIMESTAMP '2024-03-29 12:00:00' AND r.rate > 0 AND NOT isnan(r.rate))
