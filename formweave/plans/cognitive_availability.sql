-- Per roster subject: one flag per cognitive visit with a summary row, and
-- the visits present joined by ',' in visit order ('None' without any).
WITH
-- include: current_cells
,
-- include: cognitive_summary_rows
,
roster AS (
    SELECT i.subject_id FROM (
        SELECT DISTINCT subject_id FROM redcap_cells
        UNION
        SELECT DISTINCT subjectkey FROM rpms_cells
        WHERE trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
    ) i JOIN sites s ON s.id = substr(i.subject_id, 1, 2)
),
present AS (
    SELECT subject_id,
           bool_or(visit = 'baseline') AS baseline, bool_or(visit = 'month_2') AS month_2,
           bool_or(visit = 'month_6') AS month_6, bool_or(visit = 'month_12') AS month_12,
           bool_or(visit = 'month_24') AS month_24
    FROM summary GROUP BY subject_id
)
SELECT r.subject_id,
       coalesce(p.baseline, false) AS baseline, coalesce(p.month_2, false) AS month_2,
       coalesce(p.month_6, false) AS month_6, coalesce(p.month_12, false) AS month_12,
       coalesce(p.month_24, false) AS month_24,
       coalesce(nullif(concat_ws(',', CASE WHEN p.baseline THEN 'baseline' END, CASE WHEN p.month_2 THEN 'month_2' END,
                                 CASE WHEN p.month_6 THEN 'month_6' END, CASE WHEN p.month_12 THEN 'month_12' END,
                                 CASE WHEN p.month_24 THEN 'month_24' END), ''), 'None') AS summary
FROM roster r LEFT JOIN present p USING (subject_id)
