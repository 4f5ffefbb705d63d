-- uses: trimmed_rules
WITH listed AS (
    SELECT *,
           [sales_office_cond, prod_code_cond, shade_code_cond, pack_code_cond] AS conditions,
           [flip_sales_office, flip_prod_code, flip_shade_code, flip_pack_code] AS targets,
           [4, 4, 4, 3] AS widths
    FROM trimmed_rules
)
SELECT * EXCLUDE (conditions, targets, widths),
       (4 - list_count(conditions))::INTEGER AS wildcards,
       CASE WHEN list_contains(conditions || targets, '') THEN 'blank_code'
            WHEN list_bool_or([length(conditions[i]) <> widths[i] OR length(targets[i]) <> widths[i]
                               FOR i IN [1, 2, 3, 4]]) THEN 'bad_width'
            WHEN list_count(conditions) = 0 THEN 'no_condition'
            WHEN list_bool_and([coalesce(targets[i] = conditions[i], targets[i] IS NULL)
                                FOR i IN [1, 2, 3, 4]]) THEN 'no_change'
            WHEN rule_update_date IS NULL THEN 'undated' END AS problem
FROM listed
