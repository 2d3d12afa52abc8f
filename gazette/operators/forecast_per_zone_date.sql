-- One stored forecast per (zone, date), the highest id, over rows with both parts set.
SELECT id, zone_id, description, temperature, forecast_date
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY id DESC) AS rn
      FROM forecasts WHERE zone_id IS NOT NULL AND forecast_date IS NOT NULL) AS r
WHERE rn = 1
