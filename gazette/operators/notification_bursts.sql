-- Bursts per channel of distinct notifications: a gap of 2 s or more starts a new burst.
WITH ev AS (
    SELECT DISTINCT seq, channel, received_at FROM notifications
), gaps AS (
    SELECT channel, received_at,
           CASE WHEN lag(received_at) OVER w IS NULL
                  OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) >= 2000000 THEN 1 ELSE 0 END AS starts
    FROM ev
    WINDOW w AS (PARTITION BY channel ORDER BY received_at)
), numbered AS (
    SELECT channel, received_at,
           sum(starts) OVER (PARTITION BY channel ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM gaps
)
SELECT channel, min(received_at) AS first_at, max(received_at) AS last_at,
       max(received_at) + INTERVAL 2 SECOND AS closed_at, count(*) AS events
FROM numbered
GROUP BY channel, burst
