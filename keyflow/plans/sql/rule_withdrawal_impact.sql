-- uses: numbered_rules, domain_candidates, domain_edges, domain_steps, flip_resolve_domain, keyed_prices
-- Each chain is walked again without each rule that it uses. No other rule can change it.
WITH RECURSIVE fallbacks AS (
    SELECT DISTINCT ON (src) src, c.dst AS fallback
    FROM domain_candidates c JOIN domain_edges e USING (src)
    WHERE c.rule_no <> e.rule_no
    ORDER BY c.rule_update_date DESC NULLS LAST, c.dst
),
choices AS MATERIALIZED (
    SELECT src, dst, rule_no AS winner, fallback FROM domain_edges LEFT JOIN fallbacks USING (src)
),
walk AS (
    SELECT DISTINCT rule_no, depot_sku, depot_sku AS node, [depot_sku] AS path, false AS repeated
    FROM domain_steps JOIN domain_edges ON src = node
    UNION ALL
    SELECT rule_no, depot_sku, CASE WHEN winner = rule_no THEN fallback ELSE dst END AS onward,
           list_append(path, onward), list_contains(path, onward)
    FROM walk JOIN choices ON src = node
    WHERE NOT repeated AND onward IS NOT NULL
),
ends AS (SELECT DISTINCT ON (rule_no, depot_sku) * FROM walk ORDER BY len(path) DESC),
demand AS (SELECT depot_sku, sum(planned_qty) AS qty FROM keyed_prices GROUP BY ALL)
SELECT r.* EXCLUDE (rule_no, copies),
       count(*) FILTER (node <> final_depot_sku_flip) AS changed_keys,
       coalesce(sum(qty) FILTER (node <> final_depot_sku_flip), 0)::BIGINT AS changed_qty,
       count(*) FILTER (status = 'cycle' AND NOT repeated) AS uncycled_keys,
       count(*) FILTER (status <> 'cycle' AND repeated) AS newly_cycled_keys
FROM numbered_rules r
LEFT JOIN (ends JOIN flip_resolve_domain USING (depot_sku) JOIN demand USING (depot_sku)) ON ends.rule_no = r.rule_no
GROUP BY ALL
