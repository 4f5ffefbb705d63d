-- uses: rules_with_combinations
SELECT DISTINCT
       coalesce(r.sales_office_cond, depot) AS sales_office_cond,
       coalesce(r.prod_code_cond, prode) AS prod_code_cond,
       coalesce(r.shade_code_cond, shade) AS shade_code_cond,
       coalesce(r.pack_code_cond, pack) AS pack_code_cond,
       coalesce(r.flip_sales_office, r.sales_office_cond, depot) AS flip_sales_office,
       coalesce(r.flip_prod_code, r.prod_code_cond, prode) AS flip_prod_code,
       coalesce(r.flip_shade_code, r.shade_code_cond, shade) AS flip_shade_code,
       coalesce(r.flip_pack_code, r.pack_code_cond, pack) AS flip_pack_code,
       rule_update_date
FROM rules_with_combinations r
