-- Lots whose numbered units overlap, bought against sold, and what no other lot covers.
WITH placed AS (
    SELECT p.id, p.investor_id, p.symbol, p.position_date, f.entry_rate,
        f.position_amount > 0 AS bought, abs(f.position_amount) AS units,
        sum(abs(f.position_amount)) OVER (
            PARTITION BY p.investor_id, p.symbol, f.position_amount > 0 ORDER BY p.position_date, p.id) AS upto
    FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
    WHERE p.asset_type = 'FX_SPOT' AND f.position_amount <> 0
), matched AS (
    SELECT b.investor_id, b.symbol, b.id AS buy_id, s.id AS sell_id,
        (least(b.upto, s.upto) - greatest(b.upto - b.units, s.upto - s.units))::DECIMAL(20, 8) AS amount,
        greatest(b.position_date, s.position_date) AS closed_at,
        s.entry_rate - b.entry_rate AS move
    FROM placed b JOIN placed s ON s.investor_id = b.investor_id AND s.symbol = b.symbol
        AND s.upto - s.units < b.upto AND b.upto - b.units < s.upto
    WHERE b.bought AND NOT s.bought
), used AS (
    SELECT id, sum(amount) AS amount
    FROM (SELECT buy_id AS id, amount FROM matched UNION ALL SELECT sell_id, amount FROM matched)
    GROUP BY id
)
SELECT investor_id, symbol, buy_id, sell_id, amount, closed_at,
    (floor(amount)::DECIMAL(12, 0) * move
        + round((amount - floor(amount))::DECIMAL(8, 8) * move, 8))::DECIMAL(38, 8) AS realized_pnl
FROM matched
UNION ALL
SELECT p.investor_id, p.symbol, CASE WHEN bought THEN p.id END, CASE WHEN NOT bought THEN p.id END,
    (p.units - coalesce(u.amount, 0))::DECIMAL(20, 8), NULL, NULL
FROM placed p LEFT JOIN used u ON u.id = p.id
WHERE p.units > coalesce(u.amount, 0)
