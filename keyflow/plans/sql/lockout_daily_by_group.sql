-- uses: login_lockouts
SELECT make_timestamp(epoch_us(ts))::DATE AS event_day, user_group, count(*) AS attempts,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'locked') AS lockouts,
       count(*) FILTER (outcome = 'blocked') AS blocked,
       count(DISTINCT principal) FILTER (outcome = 'locked') AS locked_principals
FROM login_lockouts LEFT JOIN user_master ON user_id = principal
GROUP BY ALL
