-- One event per snapshot change; zone and date are the new values when non-NULL, else the old.
SELECT CASE WHEN b.id IS NULL THEN 'INSERT' WHEN a.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       'forecasts' AS table_name,
       coalesce(a.zone_id, b.zone_id) AS zone_id,
       coalesce(b.id, a.id) AS forecast_id,
       coalesce(a.forecast_date, b.forecast_date) AS forecast_date,
       TIMESTAMPTZ '2026-12-15 08:00:00+00' AS recorded_at
FROM forecasts AS b FULL OUTER JOIN forecasts_next AS a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL
   OR b.zone_id IS DISTINCT FROM a.zone_id OR b.description IS DISTINCT FROM a.description
   OR b.temperature IS DISTINCT FROM a.temperature OR b.forecast_date IS DISTINCT FROM a.forecast_date
