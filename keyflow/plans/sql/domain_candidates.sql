-- uses: numbered_rules, price_segments
-- The rules spelled out over all codes. known_from is the day from which the rule and all its codes exist.
WITH codes AS (
    SELECT segment, code, min(coalesce(price_date, DATE '0001-01-01')) AS known_from
    FROM price_segments UNPIVOT (code FOR segment IN (depot, prode, shade, pack))
    GROUP BY ALL
),
spelled AS (
    SELECT r.*,
           coalesce(sales_office_cond, d.code) AS depot, coalesce(prod_code_cond, p.code) AS prode,
           coalesce(shade_code_cond, s.code) AS shade, coalesce(pack_code_cond, k.code) AS pack,
           list_count([d.code, p.code, s.code, k.code])::INTEGER AS wildcards,
           greatest(DATE '0001-01-01', rule_update_date, d.known_from, p.known_from, s.known_from, k.known_from)
               AS known_from
    FROM numbered_rules r
    LEFT JOIN codes d ON d.segment = CASE WHEN sales_office_cond IS NULL THEN 'depot' END
    LEFT JOIN codes p ON p.segment = CASE WHEN prod_code_cond IS NULL THEN 'prode' END
    LEFT JOIN codes s ON s.segment = CASE WHEN shade_code_cond IS NULL THEN 'shade' END
    LEFT JOIN codes k ON k.segment = CASE WHEN pack_code_cond IS NULL THEN 'pack' END
)
SELECT depot || prode || shade || pack AS src,
       coalesce(flip_sales_office, depot) || coalesce(flip_prod_code, prode)
           || coalesce(flip_shade_code, shade) || coalesce(flip_pack_code, pack) AS dst,
       rule_update_date, wildcards, known_from, rule_no
FROM spelled
WHERE src IS NOT NULL
