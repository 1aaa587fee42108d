-- Consent date per subject: the form-system consent cell (first visit in
-- schedule order), else the CSV consent form's first data row; for CSV
-- subjects an earlier client-status enrolment date wins.
WITH
-- include: current_cells
,
form_system AS (
    SELECT subject_id, CAST(try_strptime(value, '%Y-%m-%d') AS DATE) AS consent_date
    FROM cells
    WHERE variable = 'chric_consent_date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY
        CASE split_part(event_name, '_arm_', 1) WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
             WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
             WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
             WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
             WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 99 END, event_name) = 1
),
csv_first AS (
    SELECT subjectkey AS subject_id, trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS v
    FROM rpms_cells
    WHERE column_name = 'chric_consent_date'
      AND regexp_matches(form_file, '_informed_consent_run_sheet\.csv(\.flat)?$')
    QUALIFY row_number() OVER (PARTITION BY subjectkey ORDER BY row_pos, form_file) = 1
),
csv AS (
    SELECT subject_id,
           coalesce(CASE WHEN regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(v, '%d/%m/%Y') AS DATE) END,
                    CASE WHEN regexp_full_match(substr(v, 1, 10), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN CAST(try_strptime(substr(v, 1, 10), '%d/%m/%Y') AS DATE) END) AS consent_date
    FROM csv_first
),
forms AS (
    SELECT subject_id, consent_date, false AS is_csv FROM form_system
    UNION ALL
    SELECT subject_id, consent_date, true FROM csv
    WHERE consent_date IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM form_system)
),
enrolment AS (
    SELECT subjectkey AS subject_id,
           CASE WHEN regexp_full_match(trim(consent_received, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(consent_received, ' ' || chr(9) || chr(13) || chr(10)), '%d/%m/%Y') AS DATE) END AS enrolled
    FROM client_status
)
SELECT f.subject_id,
       CASE WHEN f.is_csv AND e.enrolled < f.consent_date THEN e.enrolled ELSE f.consent_date END AS consent_date,
       CASE WHEN f.is_csv AND e.enrolled < f.consent_date THEN 'client_status' ELSE 'form' END AS source
FROM forms f LEFT JOIN enrolment e USING (subject_id)
