-- uses: judged_attempts
WITH carried AS (
    SELECT e.*, a.outcome AS attempt,
           last_value(CASE WHEN a.outcome IS NOT NULL THEN {'failures': failures, 'ends': lock_until} END
                      IGNORE NULLS) OVER so_far AS locking,
           last_value(CASE WHEN a.outcome = 'success' THEN {'since': e.ts, 'name': e.principal}
                           WHEN e.kind = 'logout' THEN {'since': NULL, 'name': NULL} END
                      IGNORE NULLS) OVER so_far AS login
    FROM distinct_events e LEFT JOIN (FROM judged_attempts WHERE scope = 'portal') a USING (event_id)
    WHERE e.browser_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY e.browser_id ORDER BY e.ts, e.event_id)
),
states AS (
    SELECT *, CASE WHEN ts <= login.since + INTERVAL 30 MINUTE THEN login.since END AS login_time FROM carried
)
SELECT event_id, browser_id,
       CASE WHEN kind = 'view' THEN if(login_time IS NULL, 'denied', 'served')
            WHEN kind = 'logout' THEN 'logged_out' ELSE coalesce(attempt, 'ignored') END AS outcome,
       coalesce(ts > lag(login_time) OVER (PARTITION BY browser_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE,
                false) AS session_expired,
       CASE WHEN login_time IS NOT NULL THEN login.name END AS username, login_time,
       coalesce(locking.failures, 0) AS login_attempts, locking.ends AS lock_until
FROM states
