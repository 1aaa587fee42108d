-- Form of every exported variable and how many raw rows carry it.
WITH routes AS (
    SELECT field_name AS variable, arg_min(form_name, field_order) AS form_name
    FROM dictionary GROUP BY field_name
)
SELECT v.variable, coalesce(r.form_name, 'uncategorized') AS form_name, v.n_rows
FROM (SELECT variable, count(*) AS n_rows FROM redcap_cells GROUP BY variable) v
LEFT JOIN routes r USING (variable)
