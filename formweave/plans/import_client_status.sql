-- Client status rows with every milestone parsed as a day-first date (dd/MM/yyyy).
SELECT subjectkey AS subject_id,
       CASE WHEN regexp_full_match(consent_received, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(consent_received, '%d/%m/%Y') AS DATE) END AS consent_received,
       CASE WHEN regexp_full_match(baseline, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(baseline, '%d/%m/%Y') AS DATE) END AS baseline,
       CASE WHEN regexp_full_match(month_1, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_1, '%d/%m/%Y') AS DATE) END AS month_1,
       CASE WHEN regexp_full_match(month_2, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_2, '%d/%m/%Y') AS DATE) END AS month_2,
       CASE WHEN regexp_full_match(month_3, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_3, '%d/%m/%Y') AS DATE) END AS month_3,
       CASE WHEN regexp_full_match(month_4, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_4, '%d/%m/%Y') AS DATE) END AS month_4,
       CASE WHEN regexp_full_match(month_5, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_5, '%d/%m/%Y') AS DATE) END AS month_5,
       CASE WHEN regexp_full_match(month_6, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_6, '%d/%m/%Y') AS DATE) END AS month_6,
       CASE WHEN regexp_full_match(month_7, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_7, '%d/%m/%Y') AS DATE) END AS month_7,
       CASE WHEN regexp_full_match(month_8, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_8, '%d/%m/%Y') AS DATE) END AS month_8,
       CASE WHEN regexp_full_match(month_9, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_9, '%d/%m/%Y') AS DATE) END AS month_9,
       CASE WHEN regexp_full_match(month_10, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_10, '%d/%m/%Y') AS DATE) END AS month_10,
       CASE WHEN regexp_full_match(month_11, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_11, '%d/%m/%Y') AS DATE) END AS month_11,
       CASE WHEN regexp_full_match(month_12, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_12, '%d/%m/%Y') AS DATE) END AS month_12,
       CASE WHEN regexp_full_match(month_18, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_18, '%d/%m/%Y') AS DATE) END AS month_18,
       CASE WHEN regexp_full_match(month_24, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(month_24, '%d/%m/%Y') AS DATE) END AS month_24,
       CASE WHEN regexp_full_match(withdrawn, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(withdrawn, '%d/%m/%Y') AS DATE) END AS withdrawn,
       CASE WHEN regexp_full_match(discontinued, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(discontinued, '%d/%m/%Y') AS DATE) END AS discontinued,
       CASE WHEN regexp_full_match(lost_to_follow_up, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(lost_to_follow_up, '%d/%m/%Y') AS DATE) END AS lost_to_follow_up
FROM client_status
