-- Investor rows breaking key, uniqueness, length or time rules.
SELECT DISTINCT rule, id FROM (
    SELECT 'duplicate_id' AS rule, id FROM investor WHERE id IN (SELECT id FROM investor GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'null_name', id FROM investor WHERE full_name IS NULL
    UNION ALL SELECT 'duplicate_name', id FROM investor
        WHERE full_name IN (SELECT full_name FROM investor GROUP BY full_name HAVING count(DISTINCT id) > 1)
    UNION ALL SELECT 'too_long', id FROM investor WHERE length(full_name) > 255
    UNION ALL SELECT 'time_order', id FROM investor WHERE updated_at < created_at
)
