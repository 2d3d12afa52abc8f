-- The bulletin of edition 2026-12-15 with every value inserted verbatim.
WITH day AS (
    SELECT zone_id, forecast_date, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY id DESC) AS rn
          FROM forecasts WHERE forecast_date = DATE '2026-12-15' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
), sec AS (
    SELECT z.offset_label, z.id AS zone_id, i.id AS info_id,
           '<h2>' || z.offset_label || ' - ' || z.city || '</h2><p>Region: ' || z.country
           || '</p><p>Highlight: ' || i.description || '</p><p>Trivia: ' || i.trivia
           || '</p><p>Weather today: ' || d.description || ' (' || CAST(d.temperature AS VARCHAR) || ' C)</p><img src="' || i.image_url
           || '" alt="Image of ' || z.city || '"><p>Video: <a href="' || i.video_url || '">watch</a></p><hr>' AS fragment
    FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
)
SELECT DATE '2026-12-15' AS edition_date,
       CAST(count(*) AS BIGINT) AS sections,
       CAST(count(*) FILTER (WHERE fragment IS NULL) AS BIGINT) AS null_sections,
       CASE WHEN count(*) FILTER (WHERE fragment IS NULL) > 0 THEN NULL
            ELSE '<div><h1>Morning bulletin</h1><hr>'
                 || coalesce(string_agg(fragment, '' ORDER BY offset_label NULLS LAST, zone_id, info_id), '')
                 || '</div>' END AS html
FROM sec
