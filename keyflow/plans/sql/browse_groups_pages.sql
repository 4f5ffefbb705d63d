-- uses: search_matches
SELECT request_id, match_no, row_key AS user_group, home_dir, folder_names
FROM searches JOIN search_matches USING (listing, term)
WHERE listing = 'groups' AND match_no > (page_no - 1) * page_size AND match_no <= page_no * page_size
