-- uses: white_space
-- Each event once, with its principal stripped and whether it arrived within an hour.
SELECT DISTINCT event_id, ts, trim(principal, blanks) AS principal, kind, browser_id,
       received_at <= ts + INTERVAL 1 HOUR AS on_time
FROM login_events, white_space
