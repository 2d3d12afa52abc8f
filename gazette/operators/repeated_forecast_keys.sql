-- (zone_id, forecast_date) pairs, both non-NULL, held by more than one stored forecast.
SELECT zone_id, forecast_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM forecasts
WHERE zone_id IS NOT NULL AND forecast_date IS NOT NULL
GROUP BY zone_id, forecast_date
HAVING count(*) > 1
