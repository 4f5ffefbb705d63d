-- uses: rule_effect_audit
WITH judged AS (
    SELECT a.* EXCLUDE (matched, won, verdict), min(b.rule_update_date) AS superseded_on
    FROM rule_effect_audit a
    LEFT JOIN rule_effect_audit b
      ON b.rule_update_date > coalesce(a.rule_update_date, DATE '-infinity')
     AND (b.sales_office_cond IS NOT DISTINCT FROM a.sales_office_cond OR b.sales_office_cond IS NULL AND a.matched > 0)
     AND (b.prod_code_cond IS NOT DISTINCT FROM a.prod_code_cond OR b.prod_code_cond IS NULL AND a.matched > 0)
     AND (b.shade_code_cond IS NOT DISTINCT FROM a.shade_code_cond OR b.shade_code_cond IS NULL AND a.matched > 0)
     AND (b.pack_code_cond IS NOT DISTINCT FROM a.pack_code_cond OR b.pack_code_cond IS NULL AND a.matched > 0)
    GROUP BY ALL
)
SELECT * EXCLUDE (superseded_on), CASE WHEN superseded_on IS NULL THEN 'kept' ELSE 'archived' END AS action,
       superseded_on
FROM judged
