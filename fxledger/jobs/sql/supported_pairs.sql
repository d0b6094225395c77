-- Distinct stored symbols with their currencies (null without a '/').
SELECT DISTINCT symbol,
    CASE WHEN contains(symbol, '/') THEN split_part(symbol, '/', 1) END AS base_currency,
    CASE WHEN contains(symbol, '/') THEN split_part(symbol, '/', 2) END AS quote_currency
FROM spot_rates
