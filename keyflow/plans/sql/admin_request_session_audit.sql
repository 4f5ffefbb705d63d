-- uses: stripped_requests, distinct_events
SELECT DISTINCT ON (request_id)
       request_id, CASE WHEN kind = 'success' THEN e.ts END AS login_time,
       CASE WHEN r.principal IS NULL THEN 'anonymous'
            WHEN NOT EXISTS (FROM allow_list WHERE pid = r.principal) THEN 'not_listed'
            WHEN login_time IS NULL THEN 'logged_out'
            WHEN r.ts > login_time + INTERVAL 30 MINUTE THEN 'expired'
            ELSE 'allowed' END AS verdict
FROM stripped_requests r
LEFT JOIN distinct_events e ON e.principal = r.principal AND e.ts <= r.ts AND kind IN ('success', 'logout')
ORDER BY e.ts DESC, event_id DESC
