-- uses: distinct_events
SELECT principal, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       count(*) FILTER (kind = 'success') AS successes, count(*) FILTER (kind <> 'success') AS failures
FROM distinct_events
WHERE on_time AND kind IN ('success', 'failure', 'service_error')
  AND principal <> '' AND principal IN (FROM allow_list)
GROUP BY ALL
