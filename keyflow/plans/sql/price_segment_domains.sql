-- uses: price_segments
SELECT segment, code, count(*) AS price_rows
FROM (SELECT depot, prode AS product, shade, pack FROM price_segments)
     UNPIVOT (code FOR segment IN (depot, product, shade, pack))
GROUP BY ALL
