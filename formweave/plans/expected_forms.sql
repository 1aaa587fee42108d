-- Visits and forms due for every subject by its schedule cohort.
WITH
-- include: current_cells
,
-- include: schedule_cohorts
SELECT subject_id, visit, form_name, form_ord FROM due
