-- History size, unusable rates, first/last date and usable rate range per symbol.
SELECT symbol,
    count(*) AS quote_count,
    count(*) FILTER (WHERE rate IS NULL OR NOT (rate > 0) OR isnan(rate)) AS bad_rates,
    min(date) AS first_date, max(date) AS last_date,
    min(rate) FILTER (WHERE rate > 0 AND NOT isnan(rate)) AS min_rate,
    max(rate) FILTER (WHERE rate > 0 AND NOT isnan(rate)) AS max_rate
FROM spot_rates GROUP BY symbol
