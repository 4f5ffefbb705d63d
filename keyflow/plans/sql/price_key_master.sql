-- uses: price_segments
SELECT DISTINCT depot, prode, shade, pack FROM price_segments
