-- Rows whose non-NULL zone_id is no zones id, one row per (table, row id).
SELECT DISTINCT table_name, row_id, zone_id FROM (
    SELECT 'zone_info' AS table_name, id AS row_id, zone_id FROM zone_info
    UNION ALL SELECT 'forecasts', id, zone_id FROM forecasts
    UNION ALL SELECT 'forecasts_next', id, zone_id FROM forecasts_next
    UNION ALL SELECT 'responses', seq, zone_id FROM responses
) AS c
WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones AS z WHERE z.id = c.zone_id)
