-- Last scheduled visit with a due form (digital-biomarker and
-- sociodemographics forms aside) that is complete and not flagged missing;
-- 'screening' when none.  Form-system missingness: '<prefix>_missing' = '1'
-- at the visit, false when the form has cells there or another flag value.
-- CSV subjects take missingness from entry status instead; none of them
-- has form-system cells in the stored tables, so they add no rows here.
WITH
-- include: current_cells
,
-- include: schedule_cohorts
,
-- include: form_status

SELECT s.subject_id, coalesce(t.started_visit, 'screening') AS started_visit
FROM (SELECT DISTINCT subject_id FROM redcap_cells) s LEFT JOIN started t USING (subject_id)
