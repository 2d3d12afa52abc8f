-- NULL or repeated row keys in every table: id, or seq for responses and notifications.
SELECT 'zones' AS table_name, id AS key_value, count(*) AS row_count FROM zones GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'zone_info', id, count(*) FROM zone_info GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'members', id, count(*) FROM members GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'forecasts', id, count(*) FROM forecasts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'forecasts_next', id, count(*) FROM forecasts_next GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'logs', id, count(*) FROM logs GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'responses', seq, count(*) FROM responses GROUP BY seq HAVING seq IS NULL OR count(*) > 1
UNION ALL SELECT 'notifications', seq, count(*) FROM notifications GROUP BY seq HAVING seq IS NULL OR count(*) > 1
