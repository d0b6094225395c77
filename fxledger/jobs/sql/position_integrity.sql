-- Positions and FX rows breaking key, reference, domain or symbol rules.
SELECT DISTINCT rule, position_id FROM (
    SELECT 'duplicate_id' AS rule, id AS position_id FROM investor_position
        WHERE id IN (SELECT id FROM investor_position GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'orphan_investor', id FROM investor_position
        WHERE investor_id NOT IN (SELECT id FROM investor WHERE id IS NOT NULL)
    UNION ALL SELECT 'bad_asset_type', id FROM investor_position WHERE asset_type IS DISTINCT FROM 'FX_SPOT'
    UNION ALL SELECT 'missing_fx', id FROM investor_position
        WHERE asset_type = 'FX_SPOT' AND id NOT IN (SELECT position_id FROM fx_spot_position WHERE position_id IS NOT NULL)
    UNION ALL SELECT 'orphan_fx', position_id FROM fx_spot_position
        WHERE position_id NOT IN (SELECT id FROM investor_position WHERE id IS NOT NULL)
    UNION ALL SELECT 'duplicate_fx', position_id FROM fx_spot_position
        WHERE position_id IN (SELECT position_id FROM fx_spot_position GROUP BY position_id HAVING count(*) > 1)
    UNION ALL SELECT 'bad_currency', position_id FROM fx_spot_position
        WHERE NOT coalesce(regexp_full_match(base_currency, '[A-Z]{3}'), false)
           OR NOT coalesce(regexp_full_match(quote_currency, '[A-Z]{3}'), false)
    UNION ALL SELECT 'symbol_mismatch', p.id FROM investor_position p JOIN fx_spot_position f ON f.position_id = p.id
        WHERE p.symbol IS DISTINCT FROM f.base_currency || '/' || f.quote_currency
)
