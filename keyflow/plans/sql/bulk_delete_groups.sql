-- uses: ticked_keys
SELECT row_key AS user_group,
       CASE WHEN row_key NOT IN (SELECT user_group FROM group_master) THEN 'not_found'
            WHEN count(user_id) > 0 THEN 'in_use' ELSE 'deleted' END AS outcome,
       count(DISTINCT user_id) AS user_count
FROM ticked_keys LEFT JOIN user_master m ON m.user_group = row_key
WHERE action = 'delete_groups'
GROUP BY row_key
