-- Mean form completeness per (site, visit) over both capture systems.
WITH
-- include: current_cells
,
-- include: rpms_rows
,
totals AS (SELECT form_name, count(DISTINCT field_name) AS total FROM dictionary GROUP BY form_name),
redcap_forms AS (
    SELECT f.subject_id, f.event_name, 100.0 * f.w / t.total AS pct
    FROM (SELECT subject_id, form_name, event_name, count(*) AS w FROM routed
          GROUP BY subject_id, form_name, event_name) f
    LEFT JOIN totals t USING (form_name)
    WHERE f.form_name <> 'uncategorized'
),
all_forms AS (
    SELECT subject_id, event_name, pct FROM redcap_forms
    UNION ALL
    SELECT subject_id, event_name, 100.0 * w / total FROM rpms_forms
)
SELECT substr(subject_id, 1, 2) AS site_id,
       CASE WHEN strpos(event_name, '_arm_') > 0 THEN substr(event_name, 1, strpos(event_name, '_arm_') - 1)
            ELSE event_name END AS visit,
       count(DISTINCT subject_id) AS n_subjects, count(*) AS n_forms, avg(pct) AS mean_percent_complete
FROM all_forms GROUP BY ALL
