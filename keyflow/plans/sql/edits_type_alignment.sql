WITH numbers AS (
    SELECT 'groups' AS table_name, trim(row_no, ' ') AS typed FROM group_edits
    UNION ALL SELECT 'users', trim(row_no, ' ') FROM user_edits
    UNION ALL VALUES ('groups', NULL), ('users', NULL)
)
SELECT table_name, 'row_no' AS column_name, 'bigint' AS wanted_type,
       count(typed) FILTER (NOT regexp_full_match(typed, '[+-]?[0-9]+') OR try_cast(typed AS BIGINT) IS NULL)
           AS bad_values,
       if(bad_values = 0, 'bigint', 'string') AS result_type
FROM numbers
GROUP BY table_name
UNION ALL
SELECT *, 'string', 0, 'string'
FROM (VALUES ('groups', 'user_group'), ('groups', 'home_dir'), ('groups', 'folder_names'),
             ('users', 'user_id'), ('users', 'user_group'))
