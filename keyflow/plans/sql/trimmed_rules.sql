-- The distinct rules after trimming their codes.
SELECT trim(COLUMNS(* EXCLUDE (rule_update_date)), ' '), rule_update_date, count(*) AS copies
FROM flip_rules
GROUP BY ALL
