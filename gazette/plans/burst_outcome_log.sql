-- One log message per dispatched burst of channel forecast_changes, logged at its close.
WITH ev AS (
    SELECT DISTINCT seq, received_at FROM notifications WHERE channel = 'forecast_changes'
), gaps AS (
    SELECT received_at,
           CASE WHEN lag(received_at) OVER w IS NULL
                  OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) >= 2000000 THEN 1 ELSE 0 END AS starts
    FROM ev
    WINDOW w AS (ORDER BY received_at)
), numbered AS (
    SELECT received_at, sum(starts) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM gaps
), bursts AS (
    SELECT min(received_at) AS burst_first_at, max(received_at) + INTERVAL 2 SECOND AS closed_at, count(*) AS events
    FROM numbered GROUP BY burst
), day AS (
    SELECT zone_id, forecast_date, description, temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, forecast_date ORDER BY id DESC) AS rn
          FROM forecasts WHERE zone_id IS NOT NULL AND forecast_date IS NOT NULL) AS f
    WHERE rn = 1
), editions AS (
    SELECT d.forecast_date AS edition_date, count(*) AS sections,
           count(*) FILTER (WHERE z.offset_label IS NULL OR z.city IS NULL OR z.country IS NULL OR i.description IS NULL
                            OR i.trivia IS NULL OR d.description IS NULL OR d.temperature IS NULL
                            OR i.image_url IS NULL OR i.video_url IS NULL) AS null_sections
    FROM zones AS z JOIN day AS d ON d.zone_id = z.id JOIN zone_info AS i ON i.zone_id = z.id
    GROUP BY d.forecast_date
), people AS (
    SELECT count(*) AS members, count(*) - count(email) AS null_emails FROM members
), outcomes AS (
    SELECT b.burst_first_at, b.closed_at, b.events,
           CAST(timezone('UTC', b.closed_at) AS DATE) AS edition_date,
           CAST(coalesce(e.sections, 0) AS BIGINT) AS sections,
           CAST(coalesce(e.null_sections, 0) AS BIGINT) AS null_sections,
           CAST(p.members - p.null_emails AS BIGINT) AS queued,
           CASE WHEN p.members = 0 THEN 'no members'
                WHEN coalesce(e.null_sections, 0) > 0 THEN 'null bulletin'
                WHEN p.null_emails > 0 THEN 'null address' END AS cause
    FROM bursts AS b CROSS JOIN people AS p
    LEFT JOIN editions AS e ON e.edition_date = CAST(timezone('UTC', b.closed_at) AS DATE)
)
SELECT burst_first_at, closed_at AS logged_at,
       CASE WHEN cause IS NULL THEN 'Email dispatch completed. Recipients: ' || CAST(queued AS VARCHAR)
            ELSE 'Email dispatch failed: ' || cause END AS message
FROM outcomes
