-- All Unicode white space, as the second argument of trim.
SELECT string_agg(chr(point), '') AS blanks
FROM (
    SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760] || generate_series(8192, 8202)
                  || [8232, 8233, 8239, 8287, 12288])::INTEGER AS point
)
