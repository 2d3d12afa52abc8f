-- Bulletins of every edition date 2026-12-01..2026-12-31, empty editions included.
WITH day AS (
    SELECT zone_id, forecast_date, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY id DESC) AS rn
          FROM forecasts
          WHERE forecast_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' AND zone_id IS NOT NULL) AS f
    WHERE rn = 1
), sec AS (
    SELECT d.forecast_date AS edition_date, z.offset_label, z.id AS zone_id, i.id AS info_id,
           '<h2>' || replace(replace(replace(replace(replace(z.offset_label, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || ' - ' || replace(replace(replace(replace(replace(z.city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</h2><p>Region: ' || replace(replace(replace(replace(replace(z.country, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '</p><p>Highlight: ' || replace(replace(replace(replace(replace(i.description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</p><p>Trivia: ' || replace(replace(replace(replace(replace(i.trivia, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '</p><p>Weather today: ' || replace(replace(replace(replace(replace(d.description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || ' (' || CAST(d.temperature AS VARCHAR) || ' C)</p><img src="' || replace(replace(replace(replace(replace(i.image_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
           || '" alt="Image of ' || replace(replace(replace(replace(replace(z.city, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '"><p>Video: <a href="' || replace(replace(replace(replace(replace(i.video_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '">watch</a></p><hr>' AS fragment
    FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
), editions AS (
    SELECT CAST(unnest(generate_series(DATE '2026-12-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS edition_date
), agg AS (
    SELECT edition_date, count(*) AS sections, count(*) FILTER (WHERE fragment IS NULL) AS null_sections,
           string_agg(fragment, '' ORDER BY offset_label NULLS LAST, zone_id, info_id) AS body
    FROM sec GROUP BY edition_date
)
SELECT e.edition_date,
       CAST(coalesce(a.sections, 0) AS BIGINT) AS sections,
       CAST(coalesce(a.null_sections, 0) AS BIGINT) AS null_sections,
       CASE WHEN coalesce(a.null_sections, 0) > 0 THEN NULL
            ELSE '<div><h1>Morning bulletin</h1><hr>' || coalesce(a.body, '') || '</div>' END AS html
FROM editions AS e LEFT JOIN agg AS a ON a.edition_date = e.edition_date
