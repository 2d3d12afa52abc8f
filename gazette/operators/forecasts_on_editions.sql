-- Stored forecasts dated 2026-12-15 or 2026-12-16, repeated keys included.
SELECT id, zone_id, description, temperature, forecast_date
FROM forecasts
WHERE forecast_date IN (DATE '2026-12-15', DATE '2026-12-16')
