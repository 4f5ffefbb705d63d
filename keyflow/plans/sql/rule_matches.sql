-- uses: trimmed_rules, price_key_master
-- Every rule beside each priced combination that it fits, with the edge that this gives.
SELECT r.*, m.*,
       depot || prode || shade || pack AS src,
       coalesce(flip_sales_office, depot) || coalesce(flip_prod_code, prode)
           || coalesce(flip_shade_code, shade) || coalesce(flip_pack_code, pack) AS dst
FROM trimmed_rules r
JOIN price_key_master m
  ON coalesce(prod_code_cond, prode) = prode AND coalesce(sales_office_cond, depot) = depot
 AND coalesce(shade_code_cond, shade) = shade AND coalesce(pack_code_cond, pack) = pack
