-- Landed file names at or past their key's high-water mark, and names of other forms.
WITH marks AS (
    SELECT replace(symbol, '/', '_') AS key,
        min(substr(strftime(last, '%Y%m%d%H%M%S%f'), 1, 17)) AS mark
    FROM (SELECT symbol, max(date) AS last FROM spot_rates GROUP BY symbol)
    GROUP BY 1
), files AS (
    SELECT DISTINCT file_name,
        CASE WHEN regexp_full_match(file_name, '[^_]*_[^_]*_\d{20}\.json')
             THEN regexp_extract(file_name, '^([^_]*_[^_]*)_(\d{20})\.json$', 1) END AS key,
        CASE WHEN regexp_full_match(file_name, '[^_]*_[^_]*_\d{20}\.json')
             THEN substr(regexp_extract(file_name, '^([^_]*_[^_]*)_(\d{20})\.json$', 2), 1, 17) END AS stamp
    FROM raw_quotes
)
SELECT f.file_name FROM files f LEFT JOIN marks m ON m.key = f.key
WHERE f.key IS NULL OR m.mark IS NULL OR f.stamp >= m.mark
