-- Row count and NULL count of every declared column of the five stored tables.
SELECT 'zones' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(id) AS null_count FROM zones
UNION ALL SELECT 'zones', 'offset_label', 'string', count(*), count(*) - count(offset_label) FROM zones
UNION ALL SELECT 'zones', 'country', 'string', count(*), count(*) - count(country) FROM zones
UNION ALL SELECT 'zones', 'city', 'string', count(*), count(*) - count(city) FROM zones
UNION ALL SELECT 'zone_info', 'id', 'bigint', count(*), count(*) - count(id) FROM zone_info
UNION ALL SELECT 'zone_info', 'zone_id', 'bigint', count(*), count(*) - count(zone_id) FROM zone_info
UNION ALL SELECT 'zone_info', 'description', 'string', count(*), count(*) - count(description) FROM zone_info
UNION ALL SELECT 'zone_info', 'trivia', 'string', count(*), count(*) - count(trivia) FROM zone_info
UNION ALL SELECT 'zone_info', 'image_url', 'string', count(*), count(*) - count(image_url) FROM zone_info
UNION ALL SELECT 'zone_info', 'video_url', 'string', count(*), count(*) - count(video_url) FROM zone_info
UNION ALL SELECT 'members', 'id', 'bigint', count(*), count(*) - count(id) FROM members
UNION ALL SELECT 'members', 'name', 'string', count(*), count(*) - count(name) FROM members
UNION ALL SELECT 'members', 'email', 'string', count(*), count(*) - count(email) FROM members
UNION ALL SELECT 'forecasts', 'id', 'bigint', count(*), count(*) - count(id) FROM forecasts
UNION ALL SELECT 'forecasts', 'zone_id', 'bigint', count(*), count(*) - count(zone_id) FROM forecasts
UNION ALL SELECT 'forecasts', 'description', 'string', count(*), count(*) - count(description) FROM forecasts
UNION ALL SELECT 'forecasts', 'temperature', 'int', count(*), count(*) - count(temperature) FROM forecasts
UNION ALL SELECT 'forecasts', 'forecast_date', 'date', count(*), count(*) - count(forecast_date) FROM forecasts
UNION ALL SELECT 'logs', 'id', 'bigint', count(*), count(*) - count(id) FROM logs
UNION ALL SELECT 'logs', 'message', 'string', count(*), count(*) - count(message) FROM logs
UNION ALL SELECT 'logs', 'logged_at', 'timestamp_ntz', count(*), count(*) - count(logged_at) FROM logs
