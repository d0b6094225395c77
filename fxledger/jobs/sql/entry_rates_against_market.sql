-- The newest usable quote of each lot's symbol at or before the time the lot was opened.
WITH lots AS (
    SELECT p.id, p.investor_id, p.symbol, f.entry_rate, p.position_date AT TIME ZONE 'UTC' AS opened
    FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
    WHERE p.asset_type = 'FX_SPOT'
), quotes AS (
    SELECT symbol, date, rate FROM spot_rates WHERE rate > 0 AND NOT isnan(rate) AND NOT isinf(rate)
), matched AS (
    SELECT l.*, (SELECT max(date) FROM quotes q WHERE q.symbol = l.symbol AND q.date <= l.opened) AS market_date
    FROM lots l
)
SELECT m.id, m.investor_id, m.symbol, m.entry_rate, m.market_date, q.rate AS market_rate,
    m.entry_rate::DOUBLE / q.rate AS entry_ratio
FROM matched m LEFT JOIN (SELECT DISTINCT * FROM quotes) q ON q.symbol = m.symbol AND q.date = m.market_date
