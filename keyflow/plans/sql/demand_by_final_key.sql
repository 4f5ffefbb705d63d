-- uses: flip_resolve_domain
SELECT final_depot_sku_flip, date_trunc('month', price_date)::DATE AS month_start, count(*) AS price_rows,
       coalesce(sum(planned_qty), 0)::BIGINT AS total_qty,
       coalesce(sum(planned_qty) FILTER (depot_sku <> final_depot_sku_flip), 0)::BIGINT AS inherited_qty
FROM keyed_prices JOIN flip_resolve_domain USING (depot_sku)
WHERE price_date IS NOT NULL
GROUP BY ALL
