-- Last completed visit per subject, gaps allowed; null when none.  A visit
-- is completed when it has a flag row, required forms (due forms minus
-- co-enrolment, sociodemographics and digital-biomarker forms), all of them
-- complete, and at least one of them not flagged missing.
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
per_visit AS (
    SELECT s.subject_id, s.visit,
           bool_and(coalesce(s.complete, false)) AS all_complete,
           bool_or(NOT coalesce(s.missing, false)) AS any_not_missing
    FROM status s
    WHERE s.form_name <> 'coenrollment_form' AND s.form_name <> 'sociodemographics'
      AND NOT contains(s.form_name, 'digital_biomarkers')
    GROUP BY s.subject_id, s.visit
),
completed AS (
    SELECT p.subject_id, arg_max(p.visit, o.o) AS completed_visit
    FROM per_visit p
    JOIN flag_rows r ON r.subject_id = p.subject_id AND r.visit = p.visit
    JOIN visit_order o ON o.visit = p.visit
    WHERE p.all_complete AND p.any_not_missing
    GROUP BY p.subject_id
)
SELECT s.subject_id, c.completed_visit
FROM (SELECT DISTINCT subject_id FROM redcap_cells) s LEFT JOIN completed c USING (subject_id)
