-- File-name key and newest stored stamp (17 digits, milliseconds truncated) per symbol.
SELECT symbol, replace(symbol, '/', '_') AS symbol_key,
    substr(strftime(max(date), '%Y%m%d%H%M%S%f'), 1, 17)
        AS last_processed
FROM spot_rates GROUP BY symbol
