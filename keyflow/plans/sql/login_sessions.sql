-- uses: distinct_events
WITH numbered AS (
    SELECT *, count(*) FILTER (kind IN ('success', 'logout'))
                  OVER (PARTITION BY principal ORDER BY ts, event_id) AS stretch
    FROM distinct_events
    WHERE principal <> ''
)
SELECT s.event_id, s.principal, s.ts AS login_time, coalesce(e.ts, s.ts + INTERVAL 30 MINUTE) AS end_time,
       CASE e.kind WHEN 'success' THEN 'relogin' WHEN 'logout' THEN 'logout' ELSE 'timeout' END AS end_reason,
       count(v.event_id) AS page_views
FROM numbered s
LEFT JOIN numbered e ON e.principal = s.principal AND e.stretch = s.stretch + 1
                    AND e.kind IN ('success', 'logout') AND e.ts <= s.ts + INTERVAL 30 MINUTE
LEFT JOIN numbered v ON v.principal = s.principal AND v.stretch = s.stretch
                    AND v.kind = 'view' AND v.ts <= s.ts + INTERVAL 30 MINUTE
WHERE s.kind = 'success'
GROUP BY ALL
