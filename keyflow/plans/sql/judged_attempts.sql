-- uses: distinct_events
-- The lockout rule, stepped through attempt by attempt, for each way of forming timelines that a job uses.
WITH RECURSIVE attempts AS (
    SELECT * FROM distinct_events WHERE kind IN ('success', 'failure', 'service_error', 'blank')
),
variants AS (
    SELECT * FROM (
        SELECT 'account' AS scope, true AS errors_count, principal AS holder, * FROM attempts WHERE principal <> ''
        UNION ALL
        SELECT 'stream', true, principal, * FROM attempts WHERE principal <> '' AND on_time
        UNION ALL
        SELECT 'portal', true, browser_id::VARCHAR, * FROM attempts WHERE browser_id IS NOT NULL
        UNION ALL
        SELECT scope, errors_count, if(scope = 'principal', principal, browser_id::VARCHAR), attempts.*
        FROM attempts, (VALUES ('principal'), ('browser')) AS s (scope), (VALUES (true), (false)) AS e (errors_count)
        WHERE principal <> '' AND browser_id IS NOT NULL
    )
),
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY scope, errors_count, holder) AS timeline,
           row_number() OVER (PARTITION BY scope, errors_count, holder ORDER BY ts, event_id) AS turn,
           kind = 'failure' OR (kind = 'service_error' AND errors_count) AS fails
    FROM variants
),
states AS (
    SELECT DISTINCT timeline, 0::BIGINT AS turn, '' AS outcome, 0 AS failures, NULL::TIMESTAMPTZ AS lock_until
    FROM numbered
    UNION ALL
    SELECT n.timeline, n.turn,
           CASE WHEN ts < lock_until THEN 'blocked' WHEN kind = 'success' THEN 'success'
                WHEN NOT fails THEN 'ignored' WHEN failures < 4 THEN 'failed' ELSE 'locked' END AS verdict,
           CASE WHEN verdict = 'success' THEN 0 WHEN verdict IN ('failed', 'locked') THEN failures + 1
                ELSE failures END,
           CASE verdict WHEN 'success' THEN NULL WHEN 'locked' THEN ts + INTERVAL 10 MINUTE ELSE lock_until END
    FROM states s JOIN numbered n ON n.timeline = s.timeline AND n.turn = s.turn + 1
)
SELECT *, greatest(5 - failures, 0) AS attempts_left FROM numbered JOIN states USING (timeline, turn)
