-- Escaped HTML fragment of each section of edition 2026-12-15; NULL when a field is NULL.
WITH day AS (
    SELECT zone_id, forecast_date, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY id DESC) AS rn
          FROM forecasts WHERE forecast_date = DATE '2026-12-15' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
)
SELECT i.id AS info_id, z.id AS zone_id,
       '<h2>' || replace(replace(replace(replace(replace(z.offset_label, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || ' - ' || replace(replace(replace(replace(replace(z.city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</h2><p>Region: ' || replace(replace(replace(replace(replace(z.country, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '</p><p>Highlight: ' || replace(replace(replace(replace(replace(i.description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</p><p>Trivia: ' || replace(replace(replace(replace(replace(i.trivia, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '</p><p>Weather today: ' || replace(replace(replace(replace(replace(d.description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || ' (' || CAST(d.temperature AS VARCHAR) || ' C)</p><img src="' || replace(replace(replace(replace(replace(i.image_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '" alt="Image of ' || replace(replace(replace(replace(replace(z.city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '"><p>Video: <a href="' || replace(replace(replace(replace(replace(i.video_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '">watch</a></p><hr>' AS fragment
FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
