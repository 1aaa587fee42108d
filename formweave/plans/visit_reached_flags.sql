-- Whether each subject's started visit is at or past each milestone visit.
WITH
-- include: current_cells
,
-- include: schedule_cohorts
,
-- include: form_status
,
reached AS (
    SELECT s.subject_id, coalesce(t.started_visit, 'screening') AS started_visit
    FROM (SELECT DISTINCT subject_id FROM redcap_cells) s LEFT JOIN started t USING (subject_id)
)
SELECT r.subject_id, r.started_visit,
       o.o >= 2 AS reached_baseline, o.o >= 3 AS reached_month_1, o.o >= 4 AS reached_month_2,
       o.o >= 8 AS reached_month_6, o.o >= 14 AS reached_month_12, o.o >= 15 AS reached_month_18
FROM reached r JOIN visit_order o ON o.visit = r.started_visit
