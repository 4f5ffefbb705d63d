-- uses: searches, stored_rows
-- The numbered matches of each term.
SELECT listing, term, row_key, user_group, home_dir, folder_names,
       row_number() OVER (PARTITION BY listing, term ORDER BY row_key) AS match_no
FROM (SELECT DISTINCT listing, term, '%' || term || '%' AS pattern FROM searches)
JOIN stored_rows ON table_name = listing
WHERE upper(row_key) LIKE pattern OR upper(user_group) LIKE pattern
   OR upper(home_dir) LIKE pattern OR upper(folder_names) LIKE pattern
