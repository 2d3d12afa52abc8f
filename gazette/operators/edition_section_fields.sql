-- Display fields of each section of edition 2026-12-15.
WITH day AS (
    SELECT zone_id, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY id DESC) AS rn
          FROM forecasts WHERE forecast_date = DATE '2026-12-15' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
)
SELECT z.id AS zone_id, i.id AS info_id, z.offset_label, z.country, z.city,
       d.description AS weather, d.temperature, i.description AS info, i.trivia, i.image_url, i.video_url
FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
