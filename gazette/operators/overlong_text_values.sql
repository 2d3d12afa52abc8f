-- Text values longer than their declared limit, counted in Unicode code points.
SELECT 'zones' AS table_name, id AS row_id, 'offset_label' AS column_name, CAST(length(offset_label) AS INTEGER) AS chars FROM zones WHERE length(offset_label) > 10
UNION ALL SELECT 'zones', id, 'country', CAST(length(country) AS INTEGER) FROM zones WHERE length(country) > 150
UNION ALL SELECT 'zones', id, 'city', CAST(length(city) AS INTEGER) FROM zones WHERE length(city) > 100
UNION ALL SELECT 'members', id, 'name', CAST(length(name) AS INTEGER) FROM members WHERE length(name) > 100
UNION ALL SELECT 'members', id, 'email', CAST(length(email) AS INTEGER) FROM members WHERE length(email) > 100
UNION ALL SELECT 'forecasts', id, 'description', CAST(length(description) AS INTEGER) FROM forecasts WHERE length(description) > 100
UNION ALL SELECT 'forecasts_next', id, 'description', CAST(length(description) AS INTEGER) FROM forecasts_next WHERE length(description) > 100
