-- uses: search_matches
SELECT request_id, page_no, page_size, coalesce(n, 0) AS total_rows,
       greatest(ceil(n / page_size), 1)::BIGINT AS total_pages
FROM searches
LEFT JOIN (SELECT listing, term, count(*) AS n FROM search_matches GROUP BY ALL) USING (listing, term)
