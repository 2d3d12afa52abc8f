-- One message per (burst of channel forecast_changes, member), members in send order.
WITH ev AS (
    SELECT DISTINCT seq, channel, received_at FROM notifications WHERE channel = 'forecast_changes'
), gaps AS (
    SELECT received_at,
           CASE WHEN lag(received_at) OVER w IS NULL
                  OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) >= 2000000 THEN 1 ELSE 0 END AS starts
    FROM ev
    WINDOW w AS (ORDER BY received_at)
), bursts AS (
    SELECT received_at AS burst_first_at FROM gaps WHERE starts = 1
), ordered AS (
    SELECT name, email, row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS send_order FROM members
)
SELECT DISTINCT b.burst_first_at, m.send_order, m.name, m.email AS recipient,
       'bulletin@example.com' AS sender, 'Morning bulletin' AS subject,
       CASE WHEN m.email IS NULL THEN 'null address' END AS error
FROM bursts AS b CROSS JOIN ordered AS m
