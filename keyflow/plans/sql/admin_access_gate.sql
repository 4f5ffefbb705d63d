-- uses: distinct_events
SELECT event_id, ts, principal, coalesce(principal <> '' AND principal IN (FROM allow_list), false) AS admitted
FROM distinct_events
WHERE kind = 'success'
