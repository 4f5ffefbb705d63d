-- uses: ticked_keys
SELECT row_key AS user_id, if(m.user_id IS NULL, 'not_found', 'deleted') AS outcome, user_group,
       count(*) AS requests
FROM ticked_keys LEFT JOIN user_master m ON m.user_id = row_key
WHERE action = 'delete_users'
GROUP BY ALL
