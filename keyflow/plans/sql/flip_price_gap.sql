-- uses: flip_changed_keys
WITH latest AS (
    SELECT DISTINCT ON (depot_sku) depot_sku, unit_price
    FROM keyed_prices
    WHERE unit_price IS NOT NULL
    ORDER BY price_date DESC NULLS LAST, unit_price DESC
)
SELECT c.depot_sku, final_depot_sku_flip, own.unit_price AS old_price, target.unit_price AS new_price,
       (target.unit_price - own.unit_price)::DECIMAL(11, 2) AS price_gap,
       final_depot_sku_flip IN (FROM priced_keys) AS target_listed
FROM flip_changed_keys c
LEFT JOIN latest own ON own.depot_sku = c.depot_sku
LEFT JOIN latest target ON target.depot_sku = final_depot_sku_flip
