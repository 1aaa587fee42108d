-- CSV form files as one row per subject, form and event.
WITH
-- include: rpms_rows
SELECT subject_id, form_name, event_name,
       CAST(w AS INTEGER) AS variables_with_data, CAST(wo AS INTEGER) AS variables_without_data,
       CAST(total AS INTEGER) AS total_variables, 100.0 * w / total AS percent_complete
FROM rpms_forms
