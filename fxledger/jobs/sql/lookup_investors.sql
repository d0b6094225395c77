-- Submitted names resolved exactly to the least investor id.
SELECT n.full_name, i.id IS NOT NULL AS found, i.id AS investor_id
FROM (SELECT DISTINCT full_name FROM position_requests WHERE full_name IS NOT NULL) n
LEFT JOIN (SELECT full_name, min(id) AS id FROM investor GROUP BY full_name) i ON i.full_name = n.full_name
