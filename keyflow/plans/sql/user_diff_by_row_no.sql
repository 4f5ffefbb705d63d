-- uses: user_edits_conform
SELECT row_no,
       CASE WHEN m.row_no IS NULL THEN 'added' WHEN e.row_no IS NULL THEN 'deleted'
            ELSE 'edited' END AS change_type,
       m.user_id AS old_user_id, m.user_group AS old_user_group,
       e.user_id AS new_user_id, e.user_group AS new_user_group,
       change_type = 'edited' AND m.user_id IS DISTINCT FROM e.user_id AS key_changed
FROM user_master m FULL JOIN user_edits_conform e USING (row_no)
WHERE m.row_no IS NULL OR m.user_id IS DISTINCT FROM e.user_id OR m.user_group IS DISTINCT FROM e.user_group
