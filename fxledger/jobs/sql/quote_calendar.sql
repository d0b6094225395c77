-- One 09:00 slot per stored symbol and weekday, 2024-01-01 to 2024-03-29.
SELECT s.symbol, CAST(d.day AS TIMESTAMP) + INTERVAL 9 HOUR AS slot
FROM (SELECT DISTINCT symbol FROM spot_rates) s,
     (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-29', INTERVAL 1 DAY)) AS DATE) AS day) d
WHERE isodow(d.day) <= 5
