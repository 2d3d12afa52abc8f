-- Every row of the five stored tables that breaks a declared constraint, one row per rule and column.
SELECT DISTINCT table_name, row_id, rule, column_name FROM (
    SELECT 'zones' AS table_name, id AS row_id, 'duplicate_id' AS rule, 'id' AS column_name FROM zones GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL SELECT 'zone_info', id, 'duplicate_id', 'id' FROM zone_info GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL SELECT 'members', id, 'duplicate_id', 'id' FROM members GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL SELECT 'forecasts', id, 'duplicate_id', 'id' FROM forecasts GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL SELECT 'logs', id, 'duplicate_id', 'id' FROM logs GROUP BY id HAVING id IS NULL OR count(*) > 1
    UNION ALL
    SELECT 'forecasts', f.id, 'duplicate_key', 'zone_id,forecast_date'
    FROM forecasts AS f
    WHERE f.zone_id IS NOT NULL AND f.forecast_date IS NOT NULL
      AND (SELECT count(*) FROM forecasts AS g WHERE g.zone_id = f.zone_id AND g.forecast_date = f.forecast_date) > 1
    UNION ALL
    SELECT 'zone_info', id, 'missing_parent', 'zone_id' FROM zone_info AS c
    WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones AS z WHERE z.id = c.zone_id)
    UNION ALL
    SELECT 'forecasts', id, 'missing_parent', 'zone_id' FROM forecasts AS c
    WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones AS z WHERE z.id = c.zone_id)
    UNION ALL SELECT 'zones', id, 'too_long', 'offset_label' FROM zones WHERE length(offset_label) > 10
    UNION ALL SELECT 'zones', id, 'too_long', 'country' FROM zones WHERE length(country) > 150
    UNION ALL SELECT 'zones', id, 'too_long', 'city' FROM zones WHERE length(city) > 100
    UNION ALL SELECT 'members', id, 'too_long', 'name' FROM members WHERE length(name) > 100
    UNION ALL SELECT 'members', id, 'too_long', 'email' FROM members WHERE length(email) > 100
    UNION ALL SELECT 'forecasts', id, 'too_long', 'description' FROM forecasts WHERE length(description) > 100
) AS v
