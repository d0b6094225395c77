-- Expected weekdays without a usable quote.
WITH expected AS (
    SELECT s.symbol, d.day
    FROM (SELECT DISTINCT symbol FROM spot_rates) s,
         (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-29', INTERVAL 1 DAY)) AS DATE) AS day) d
    WHERE isodow(d.day) <= 5
)
SELECT e.symbol, e.day FROM expected e
WHERE NOT EXISTS (
    SELECT 1 FROM spot_rates r
    WHERE r.symbol = e.symbol AND CAST(r.date AS DATE) = e.day AND r.rate > 0 AND NOT isnan(r.rate)
)
