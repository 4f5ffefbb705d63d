-- uses: priced_keys, flip_latest_edges
SELECT node,
       node IN (SELECT src FROM flip_latest_edges) AS has_edge,
       (SELECT count(*) FROM flip_latest_edges WHERE dst = node) AS in_degree,
       node IN (FROM priced_keys) AS priced
FROM (SELECT src AS node FROM flip_latest_edges UNION SELECT dst FROM flip_latest_edges)
