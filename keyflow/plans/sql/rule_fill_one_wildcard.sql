-- uses: rules_with_combinations
SELECT DISTINCT * EXCLUDE (copies, depot, prode, shade, pack)
                  REPLACE (coalesce(sales_office_cond, depot) AS sales_office_cond)
FROM rules_with_combinations
