-- Expected, completed and QC-issue flags for every tracker subject and every
-- (form, visit) pair of the schedule; a tracker column is '<form>_<visit>'
-- split at the longest visit suffix.
WITH visits(v) AS (
    VALUES ('screening'), ('baseline'), ('month_1'), ('month_2'), ('month_3'), ('month_4'), ('month_5'),
           ('month_6'), ('month_7'), ('month_8'), ('month_9'), ('month_10'), ('month_11'), ('month_12'),
           ('month_18'), ('month_24')
),
pairs AS (SELECT DISTINCT unnest(forms) AS form_name, visit FROM schedule),
subjects AS (SELECT DISTINCT subject FROM qc_tracker),
split AS (
    SELECT t.subject, t.workbook, t.cell_value, v.v AS visit,
           substr(t.column_name, 1, length(t.column_name) - length(v.v) - 1) AS form_name
    FROM qc_tracker t JOIN visits v ON ends_with(t.column_name, '_' || v.v)
                                    AND length(t.column_name) > length(v.v) + 1
    QUALIFY row_number() OVER (PARTITION BY t.subject, t.workbook, t.column_name ORDER BY length(v.v) DESC) = 1
),
cells AS (
    SELECT subject, form_name, visit, arg_min(cell_value, workbook) AS cell_value
    FROM split GROUP BY subject, form_name, visit
),
joined AS (
    SELECT s.subject AS subject_id, p.form_name, p.visit, c.subject IS NOT NULL AS present,
           trim(c.cell_value, ' ' || chr(9) || chr(13) || chr(10)) AS text
    FROM subjects s CROSS JOIN pairs p
    LEFT JOIN cells c ON c.subject = s.subject AND c.form_name = p.form_name AND c.visit = p.visit
)
SELECT subject_id, form_name, visit,
       CASE WHEN present AND coalesce(text, '') = '' THEN true
            WHEN NOT present OR text = 'NA' THEN false ELSE true END AS expected,
       CASE WHEN present AND coalesce(text, '') = '' THEN true
            WHEN NOT present OR text = 'NA' THEN false
            WHEN text IN ('Not in CSV', 'Not Marked Complete') THEN false END AS completed,
       CASE WHEN present AND coalesce(text, '') = '' THEN false
            WHEN NOT present OR text = 'NA' THEN false
            WHEN text IN ('Not in CSV', 'Not Marked Complete') THEN false ELSE true END AS qc_issue,
       CASE WHEN present AND coalesce(text, '') <> '' AND text <> 'NA'
                 AND text NOT IN ('Not in CSV', 'Not Marked Complete') THEN text END AS comment
FROM joined
