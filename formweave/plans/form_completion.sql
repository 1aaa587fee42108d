-- Whether each due form is marked complete: '<prefix>_complete', else
-- '<form>_complete', at the visit; '2' is complete; no flag is null.
WITH
-- include: current_cells
,
-- include: schedule_cohorts
,
prefixes AS (
    SELECT form_name, arg_min(split_part(field_name, '_', 1), field_order) AS prefix
    FROM dictionary GROUP BY form_name
),
flags AS (
    SELECT subject_id, split_part(event_name, '_arm_', 1) AS visit, variable, arg_min(value, event_name) AS value
    FROM cells WHERE ends_with(variable, '_complete')
    GROUP BY ALL
),
flag_rows AS (SELECT DISTINCT subject_id, visit FROM flags)
SELECT d.subject_id, d.visit, d.form_name,
       CASE WHEN coalesce(fp.value, ff.value) IS NOT NULL THEN coalesce(fp.value, ff.value) = '2' END AS complete,
       r.subject_id IS NOT NULL AS has_flag_row
FROM due d
LEFT JOIN prefixes x USING (form_name)
LEFT JOIN flags fp ON fp.subject_id = d.subject_id AND fp.visit = d.visit AND fp.variable = x.prefix || '_complete'
LEFT JOIN flags ff ON ff.subject_id = d.subject_id AND ff.visit = d.visit AND ff.variable = d.form_name || '_complete'
LEFT JOIN flag_rows r ON r.subject_id = d.subject_id AND r.visit = d.visit
