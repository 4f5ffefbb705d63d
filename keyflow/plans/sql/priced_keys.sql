-- uses: keyed_prices
SELECT DISTINCT depot_sku FROM keyed_prices
