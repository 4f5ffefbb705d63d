-- uses: login_sessions
-- A peak is reached when some session starts, or when the hour does.
WITH spans AS (
    SELECT event_id, epoch_us(login_time) AS opens, epoch_us(end_time) AS closes,
           unnest(range(opens - opens % 3600000000, closes, 3600000000)) AS hour
    FROM login_sessions
    WHERE login_time < end_time
),
instants AS (
    SELECT a.hour, count(*) AS open_then
    FROM spans a
    JOIN spans b ON b.hour = a.hour AND b.opens <= greatest(a.opens, a.hour) AND greatest(a.opens, a.hour) < b.closes
    GROUP BY a.hour, a.event_id
)
SELECT to_timestamp(hour // 1000000) AS hour_start, count(*) AS sessions, max(open_then) AS peak_sessions
FROM instants
GROUP BY hour
