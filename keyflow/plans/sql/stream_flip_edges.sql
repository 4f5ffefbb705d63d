-- uses: flip_latest_edges
SELECT * FROM flip_latest_edges
