-- uses: flip_resolve_domain
SELECT *, CASE WHEN depth <= 8 THEN 1 ELSE 2 END AS finished_in_run FROM flip_resolve_domain
