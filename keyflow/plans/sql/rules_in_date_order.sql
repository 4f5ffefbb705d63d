SELECT row_number() OVER (
           ORDER BY rule_update_date NULLS FIRST,
                    sales_office_cond NULLS FIRST, prod_code_cond NULLS FIRST,
                    shade_code_cond NULLS FIRST, pack_code_cond NULLS FIRST,
                    flip_sales_office NULLS FIRST, flip_prod_code NULLS FIRST,
                    flip_shade_code NULLS FIRST, flip_pack_code NULLS FIRST
       ) - 1 AS row_id, *
FROM flip_rules
