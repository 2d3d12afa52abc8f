-- Latest stored forecast per zone: newest date first (undated rows last), then highest id.
SELECT id, zone_id, description, temperature, forecast_date
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY forecast_date DESC NULLS LAST, id DESC) AS rn
      FROM forecasts WHERE zone_id IS NOT NULL) AS r
WHERE rn = 1
