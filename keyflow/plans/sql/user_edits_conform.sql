-- uses: white_space
SELECT user_id, user_group, number AS row_no
FROM (
    SELECT *, try_cast(regexp_extract(trim(row_no, blanks), '^([+-]?[0-9]{1,18})(\.0+)?$', 1) AS BIGINT) AS number
    FROM user_edits, white_space
)
QUALIFY number IS NULL OR grid_pos = min(grid_pos) OVER (PARTITION BY number)
