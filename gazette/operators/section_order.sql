-- Section numbers per edition 2026-12-01..2026-12-30: binary label order, NULL labels last, then zone, then info.
WITH day AS (
    SELECT zone_id, forecast_date
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY id DESC) AS rn
          FROM forecasts
          WHERE forecast_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-30' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
)
SELECT d.forecast_date AS edition_date, i.id AS info_id, z.id AS zone_id, z.offset_label,
       row_number() OVER (PARTITION BY d.forecast_date ORDER BY z.offset_label ASC NULLS LAST, z.id, i.id) AS section_no
FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
