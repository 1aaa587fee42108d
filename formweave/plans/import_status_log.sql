-- The status log with trimmed sub-status, day-first dates and the event each status stands for.
SELECT subjectkey AS subject_id, main_status,
       trim(sub_status, ' ' || chr(9) || chr(13) || chr(10)) AS sub_status,
       CASE WHEN regexp_full_match(status_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(status_date, '%d/%m/%Y') AS DATE) END AS status_date,
       CASE WHEN trim(main_status) = 'Baseline' THEN 'baseline'
            WHEN regexp_full_match(trim(main_status), 'Month [0-9]+')
                 THEN 'month_' || CAST(CAST(substr(trim(main_status), 7) AS INTEGER) AS VARCHAR)
            WHEN trim(main_status) IN ('Consent Received (Enrolled)', 'Screen Fail') THEN 'screening'
            WHEN trim(main_status) IN ('Withdrawn', 'Discontinued') THEN 'removed'
            ELSE 'other' END AS event
FROM status_log
