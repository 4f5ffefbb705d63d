-- The trimmed segments of every price row.
SELECT trim(depot, ' ') AS depot,
       trim(substr(sku, 1, 4), ' ') AS prode,
       trim(substr(sku, 5, 4), ' ') AS shade,
       trim(substr(sku, 9, 3), ' ') AS pack,
       price_date
FROM price_data
