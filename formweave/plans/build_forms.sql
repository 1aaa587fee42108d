-- Completeness of every present form row of the form system.
WITH
-- include: current_cells
,
totals AS (SELECT form_name, count(DISTINCT field_name) AS total FROM dictionary GROUP BY form_name)
SELECT f.subject_id, f.form_name, f.event_name,
       CAST(f.w AS INTEGER) AS variables_with_data,
       CAST(CASE WHEN f.form_name <> 'uncategorized' THEN t.total - f.w END AS INTEGER) AS variables_without_data,
       CAST(CASE WHEN f.form_name <> 'uncategorized' THEN t.total END AS INTEGER) AS total_variables,
       CASE WHEN f.form_name <> 'uncategorized' THEN 100.0 * f.w / t.total END AS percent_complete
FROM (SELECT subject_id, form_name, event_name, count(*) AS w FROM routed
      GROUP BY subject_id, form_name, event_name) f
LEFT JOIN totals t USING (form_name)
