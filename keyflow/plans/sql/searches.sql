-- uses: white_space
-- The searches on users and groups, with their arguments read.
WITH typed AS (
    SELECT request_id, listing, upper(coalesce(trim(search_text, blanks), '')) AS term,
           try_cast(regexp_extract(trim(page, blanks), '^[+-]?[0-9]{1,15}$') AS BIGINT) AS page,
           try_cast(regexp_extract(trim(per_page, blanks), '^[+-]?[0-9]{1,15}$') AS BIGINT) AS size
    FROM browse_requests, white_space
    WHERE listing IN ('users', 'groups')
)
SELECT request_id, listing, term, greatest(page, 1) AS page_no,
       (CASE WHEN size IN (5, 10, 20, 50) THEN size ELSE 10 END)::INTEGER AS page_size
FROM typed
