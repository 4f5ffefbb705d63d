-- uses: trimmed_rules
SELECT sales_office_cond || prod_code_cond || shade_code_cond || pack_code_cond AS src,
       coalesce(flip_sales_office, sales_office_cond) || coalesce(flip_prod_code, prod_code_cond)
           || coalesce(flip_shade_code, shade_code_cond) || coalesce(flip_pack_code, pack_code_cond) AS dst,
       rule_update_date
FROM trimmed_rules
WHERE src IS NOT NULL
