-- Per subject and each of the 16 visits: whether the visit is completed and
-- its required forms sorted into completed, not completed, missing (only
-- when all are complete) and completed-not-missing lists, in schedule order.
WITH
-- include: current_cells
,
-- include: schedule_cohorts
,
-- include: form_status
,
flag_rows AS (
    SELECT DISTINCT subject_id, split_part(event_name, '_arm_', 1) AS visit
    FROM cells WHERE ends_with(variable, '_complete')
),
req AS (
    SELECT * FROM status
    WHERE form_name <> 'coenrollment_form' AND form_name <> 'sociodemographics'
      AND NOT contains(form_name, 'digital_biomarkers')
),
per_visit AS (
    SELECT subject_id, visit,
           bool_and(coalesce(complete, false)) AS all_complete,
           bool_or(NOT coalesce(missing, false)) AS any_not_missing,
           list(form_name ORDER BY form_ord, form_name) FILTER (WHERE coalesce(complete, false)) AS done,
           list(form_name ORDER BY form_ord, form_name) FILTER (WHERE NOT coalesce(complete, false)) AS not_done,
           list(form_name ORDER BY form_ord, form_name) FILTER (WHERE coalesce(missing, false)) AS miss,
           list(form_name ORDER BY form_ord, form_name) FILTER (WHERE coalesce(complete, false) AND NOT coalesce(missing, false)) AS done_present
    FROM req GROUP BY subject_id, visit
),
grid AS (
    SELECT s.subject_id, o.visit FROM (SELECT DISTINCT subject_id FROM redcap_cells) s CROSS JOIN visit_order o
)
SELECT g.subject_id, g.visit,
       coalesce(r.subject_id IS NOT NULL AND p.all_complete AND p.any_not_missing, false) AS completed,
       CASE WHEN r.subject_id IS NOT NULL AND p.subject_id IS NOT NULL THEN coalesce(p.done, []) ELSE [] END AS completed_forms,
       CASE WHEN r.subject_id IS NOT NULL AND p.subject_id IS NOT NULL THEN coalesce(p.not_done, []) ELSE [] END AS not_completed_forms,
       CASE WHEN r.subject_id IS NOT NULL AND p.subject_id IS NOT NULL AND p.all_complete THEN coalesce(p.miss, []) ELSE [] END AS missing_forms,
       CASE WHEN r.subject_id IS NOT NULL AND p.subject_id IS NOT NULL THEN coalesce(p.done_present, []) ELSE [] END AS completed_not_missing
FROM grid g
LEFT JOIN per_visit p ON p.subject_id = g.subject_id AND p.visit = g.visit
LEFT JOIN flag_rows r ON r.subject_id = g.subject_id AND r.visit = g.visit
