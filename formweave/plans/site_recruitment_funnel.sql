-- Subjects per site and recruitment status (a null status is its own group).
WITH
-- include: current_cells
,
-- include: schedule_cohorts
,
-- include: form_status
,
-- include: funnel
SELECT substr(r.subject_id, 1, 2) AS site_id, s.network, r.recruitment_status, count(*) AS n_subjects
FROM recruitment r LEFT JOIN sites s ON s.id = substr(r.subject_id, 1, 2)
GROUP BY ALL
