-- uses: white_space
-- The distinct, stripped keys in each request's delete list.
SELECT DISTINCT request_id, action, trim(entry, blanks) AS row_key
FROM (SELECT request_id, action, unnest(delete_keys) AS entry FROM admin_requests), white_space
WHERE row_key <> ''
