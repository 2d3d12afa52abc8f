-- INSERT, UPDATE and DELETE records between forecasts (before) and forecasts_next (after) by id.
SELECT CASE WHEN b.id IS NULL THEN 'INSERT' WHEN a.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       coalesce(b.id, a.id) AS id,
       b.zone_id AS old_zone_id, b.description AS old_description, b.temperature AS old_temperature, b.forecast_date AS old_forecast_date,
       a.zone_id AS new_zone_id, a.description AS new_description, a.temperature AS new_temperature, a.forecast_date AS new_forecast_date
FROM forecasts AS b FULL OUTER JOIN forecasts_next AS a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL
   OR b.zone_id IS DISTINCT FROM a.zone_id OR b.description IS DISTINCT FROM a.description
   OR b.temperature IS DISTINCT FROM a.temperature OR b.forecast_date IS DISTINCT FROM a.forecast_date
