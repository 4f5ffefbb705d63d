SELECT depot, sku,
       CASE WHEN depot IS NULL OR sku IS NULL THEN 'null_part'
            WHEN length(trim(depot, ' ')) <> 4 THEN 'bad_depot'
            WHEN length(trim(sku, ' ')) < 11 THEN 'short_sku'
            WHEN length(trim(sku, ' ')) > 11 THEN 'long_sku'
            WHEN length(depot || sku) > 15 THEN 'padded' END AS problem,
       count(*) AS price_rows
FROM price_data
WHERE problem IS NOT NULL
GROUP BY depot, sku
