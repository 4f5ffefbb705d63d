-- uses: white_space
SELECT DISTINCT request_id, app_name, url
FROM (
    SELECT request_id, lower(coalesce(trim(search_text, blanks), '')) AS term
    FROM browse_requests, white_space
    WHERE listing = 'apps'
)
JOIN app_catalog ON contains(lower(app_name), term) OR contains(lower(description), term)
