-- uses: admin_change_set
SELECT table_name,
       count(*) FILTER (change_type = 'added') AS added,
       count(*) FILTER (change_type = 'edited') AS edited,
       count(*) FILTER (change_type = 'deleted') AS deleted
FROM (VALUES ('groups'), ('users')) AS tables (table_name) LEFT JOIN admin_change_set USING (table_name)
GROUP BY table_name
