-- uses: distinct_events
SELECT event_id, principal, ts, CASE WHEN border.kind = 'success' THEN border.since END AS login_time,
       CASE WHEN login_time IS NULL THEN 'logged_out' WHEN ts > login_time + INTERVAL 30 MINUTE THEN 'expired'
            ELSE 'active' END AS session_state
FROM (
    SELECT *, last_value(CASE WHEN kind IN ('success', 'logout') THEN {'kind': kind, 'since': ts} END IGNORE NULLS)
                  OVER (PARTITION BY principal ORDER BY ts, event_id) AS border
    FROM distinct_events
    WHERE principal <> ''
)
