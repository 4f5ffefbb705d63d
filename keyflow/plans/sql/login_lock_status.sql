-- uses: login_lockouts
SELECT DISTINCT ON (principal)
       principal, attempts_left, lock_until, coalesce(moment < lock_until, false) AS is_locked,
       if(is_locked, (epoch_us(lock_until) - epoch_us(moment)) // 1000000, 0) AS seconds_left
FROM login_lockouts, (SELECT TIMESTAMPTZ '2025-03-14 10:00:00+00' AS moment)
WHERE ts <= moment
ORDER BY ts DESC, event_id DESC
