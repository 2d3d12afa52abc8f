-- Zones with no section in edition 2026-12-15: no forecast that day, else no editorial row.
SELECT z.id AS zone_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM forecasts AS f WHERE f.zone_id = z.id AND f.forecast_date = DATE '2026-12-15')
            THEN 'no_forecast' ELSE 'no_info' END AS cause
FROM zones AS z
WHERE NOT EXISTS (SELECT 1 FROM forecasts AS f WHERE f.zone_id = z.id AND f.forecast_date = DATE '2026-12-15')
   OR NOT EXISTS (SELECT 1 FROM zone_info AS i WHERE i.zone_id = z.id)
