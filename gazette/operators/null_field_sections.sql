-- Sections of editions 2026-12-01..2026-12-30 with NULL display fields, listed in display order.
WITH day AS (
    SELECT zone_id, forecast_date, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY id DESC) AS rn
          FROM forecasts
          WHERE forecast_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-30' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
), sec AS (
    SELECT d.forecast_date AS edition_date, i.id AS info_id, z.id AS zone_id,
           list_filter([CASE WHEN z.offset_label IS NULL THEN 'offset_label' END,
                        CASE WHEN z.city IS NULL THEN 'city' END,
                        CASE WHEN z.country IS NULL THEN 'country' END,
                        CASE WHEN i.description IS NULL THEN 'info' END,
                        CASE WHEN i.trivia IS NULL THEN 'trivia' END,
                        CASE WHEN d.description IS NULL THEN 'weather' END,
                        CASE WHEN d.temperature IS NULL THEN 'temperature' END,
                        CASE WHEN i.image_url IS NULL THEN 'image_url' END,
                        CASE WHEN i.video_url IS NULL THEN 'video_url' END], lambda x: x IS NOT NULL) AS null_fields
    FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
)
SELECT edition_date, info_id, zone_id, null_fields FROM sec WHERE len(null_fields) > 0
