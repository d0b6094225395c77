-- Three newest stored quotes of every symbol.
SELECT symbol, rank, date, rate FROM (
    SELECT symbol, date, rate,
        CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank
    FROM spot_rates
) WHERE rank <= 3
