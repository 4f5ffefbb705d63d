WITH found AS (
    SELECT user_id, user_group FROM user_master WHERE upper(user_id) LIKE '%NORTH%' OR upper(user_group) LIKE '%NORTH%'
)
SELECT user_id, user_group, total_rows, greatest((total_rows + 49) // 50, 1) AS total_pages
FROM (SELECT count(*) AS total_rows FROM found)
LEFT JOIN (SELECT * FROM found ORDER BY user_id LIMIT 50) ON true
