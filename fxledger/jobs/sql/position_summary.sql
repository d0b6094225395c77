-- Lots, total amount and first/last position date per investor and symbol.
SELECT p.investor_id, p.symbol, count(*) AS lot_count,
    CAST(sum(f.position_amount) AS DECIMAL(30, 8)) AS total_amount,
    min(p.position_date) AS first_date, max(p.position_date) AS last_date
FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
WHERE p.asset_type = 'FX_SPOT'
GROUP BY p.investor_id, p.symbol
