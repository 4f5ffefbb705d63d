-- uses: flip_resolve_domain
SELECT final_depot_sku_flip, count(*) AS price_rows, coalesce(sum(planned_qty), 0)::BIGINT AS total_qty,
       max(price_date) AS last_price_date
FROM keyed_prices JOIN flip_resolve_domain USING (depot_sku)
GROUP BY ALL
