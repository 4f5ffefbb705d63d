-- uses: judged_attempts
SELECT scope, errors_count,
       count(*) FILTER (outcome = 'success') AS n_success,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'locked') AS n_locked,
       count(*) FILTER (outcome = 'blocked') AS n_blocked,
       count(*) FILTER (outcome = 'ignored') AS n_ignored,
       count(DISTINCT holder) FILTER (outcome = 'locked') AS locked_keys
FROM (VALUES ('principal', true), ('principal', false), ('browser', true), ('browser', false))
    AS policies (scope, errors_count)
LEFT JOIN judged_attempts USING (scope, errors_count)
GROUP BY ALL
