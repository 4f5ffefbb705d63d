-- uses: judged_attempts
SELECT event_id, principal, ts, outcome, attempts_left, lock_until FROM judged_attempts WHERE scope = 'account'
