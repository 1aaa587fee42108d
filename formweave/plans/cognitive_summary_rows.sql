-- Shared common table expressions: the cognitive summary rows (needs current_cells).
latest AS (SELECT subject_id, max(source_mdate) AS m FROM cognitive_cells GROUP BY subject_id),
session_cells AS (
    SELECT DISTINCT c.subject_id, c.source_file, c.session_pos, c.variable, trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS value
    FROM cognitive_cells c JOIN latest l ON l.subject_id = c.subject_id AND c.source_mdate = l.m
    WHERE trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
sessions AS (
    SELECT subject_id, session_pos,
           coalesce(CASE WHEN regexp_full_match(min(value) FILTER (WHERE variable = 'interview_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(min(value) FILTER (WHERE variable = 'interview_date'), '%Y-%m-%d') AS DATE) END,
                    CASE WHEN regexp_full_match(split_part(min(value) FILTER (WHERE variable = 'session_date'), '|', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(split_part(min(value) FILTER (WHERE variable = 'session_date'), '|', 1), '%Y-%m-%d') AS DATE) END) AS session_date
    FROM session_cells GROUP BY subject_id, source_file, session_pos
),
runs AS (
    SELECT subject_id, event_name AS run_event, CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) AS d
    FROM routed
    WHERE form_name = 'penncnb' AND variable = 'chrpenn_interview_date'
      AND regexp_full_match(substr(value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NOT NULL
),
exact AS (
    SELECT s.subject_id, s.session_pos, split_part(r.run_event, '_arm_', 1) AS visit
    FROM sessions s JOIN runs r ON r.subject_id = s.subject_id AND r.d = s.session_date
    QUALIFY row_number() OVER (PARTITION BY s.subject_id, s.session_pos
                               ORDER BY CASE split_part(r.run_event, '_arm_', 1) WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
             WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
             WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
             WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
             WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 99 END, r.run_event) = 1
),
cand AS (
    SELECT subject_id, split_part(event_name, '_arm_', 1) AS visit, form_name,
           CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM routed WHERE contains(variable, 'date') AND NOT contains(form_name, 'digital_biomarkers')
),
kept AS (SELECT * FROM cand WHERE d >= DATE '2019-01-01'),
first_form AS (SELECT subject_id, visit, min(form_name) AS form_name FROM kept GROUP BY subject_id, visit),
modal AS (
    SELECT k.subject_id, k.visit, k.d AS modal_date
    FROM kept k JOIN first_form f USING (subject_id, visit, form_name)
    GROUP BY k.subject_id, k.visit, k.d
    QUALIFY row_number() OVER (PARTITION BY k.subject_id, k.visit ORDER BY count(*) DESC, k.d) = 1
),
near AS (
    SELECT s.subject_id, s.session_pos, m.visit
    FROM sessions s JOIN modal m USING (subject_id)
    WHERE s.session_date IS NOT NULL AND m.visit IN ('baseline', 'month_2', 'month_6', 'month_12', 'month_24')
    QUALIFY row_number() OVER (PARTITION BY s.subject_id, s.session_pos
                               ORDER BY abs(date_diff('day', m.modal_date, s.session_date)),
                                        CASE m.visit WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
             WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
             WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
             WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
             WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 99 END, m.visit) = 1
),
placed AS (
    SELECT s.subject_id, s.session_pos, s.session_date, coalesce(e.visit, n.visit, 'uncategorized') AS visit
    FROM sessions s
    LEFT JOIN exact e USING (subject_id, session_pos)
    LEFT JOIN near n USING (subject_id, session_pos)
    WHERE s.session_date IS NOT NULL
),
cog AS (SELECT * FROM placed WHERE visit IN ('baseline', 'month_2', 'month_6', 'month_12', 'month_24')),
statuses AS (
    SELECT c.subject_id, p.visit,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'mpract') AND contains(variable, 'system_status')), 'Not Available') AS mpract_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'mpract') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS mpract_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'spcptn90') AND contains(variable, 'system_status')), 'Not Available') AS spcptn90_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'spcptn90') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS spcptn90_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'er40') AND contains(variable, 'system_status')), 'Not Available') AS er40_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'er40') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS er40_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'sfnb2') AND contains(variable, 'system_status')), 'Not Available') AS sfnb2_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'sfnb2') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS sfnb2_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'digsym') AND contains(variable, 'system_status')), 'Not Available') AS digsym_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'digsym') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS digsym_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'volt') AND contains(variable, 'system_status')), 'Not Available') AS volt_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'volt') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS volt_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'sctap') AND contains(variable, 'system_status')), 'Not Available') AS sctap_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'sctap') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS sctap_manual_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'pllt') AND contains(variable, 'system_status')), 'Not Available') AS pllt_system_status,
           coalesce(arg_min(value, (session_pos, variable)) FILTER (WHERE contains(variable, 'pllt') AND contains(variable, 'status') AND NOT contains(variable, 'system_status')), 'Not Available') AS pllt_manual_status
    FROM session_cells c JOIN cog p USING (subject_id, session_pos)
    GROUP BY c.subject_id, p.visit
),
visit_dates AS (
    SELECT subject_id, visit, arg_min(session_date, session_pos) AS session_date
    FROM cog WHERE session_date IS NOT NULL GROUP BY subject_id, visit
),
form_system AS (
    SELECT subject_id, CAST(try_strptime(value, '%Y-%m-%d') AS DATE) AS consent_date
    FROM cells
    WHERE variable = 'chric_consent_date' AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY CASE split_part(event_name, '_arm_', 1) WHEN 'screening' THEN 1 WHEN 'baseline' THEN 2
             WHEN 'month_1' THEN 3 WHEN 'month_2' THEN 4 WHEN 'month_3' THEN 5 WHEN 'month_4' THEN 6
             WHEN 'month_5' THEN 7 WHEN 'month_6' THEN 8 WHEN 'month_7' THEN 9 WHEN 'month_8' THEN 10
             WHEN 'month_9' THEN 11 WHEN 'month_10' THEN 12 WHEN 'month_11' THEN 13 WHEN 'month_12' THEN 14
             WHEN 'month_18' THEN 15 WHEN 'month_24' THEN 16 ELSE 99 END, event_name) = 1
),
csv_first AS (
    SELECT subjectkey AS subject_id, trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS v
    FROM rpms_cells
    WHERE column_name = 'chric_consent_date' AND regexp_matches(form_file, '_informed_consent_run_sheet\.csv(\.flat)?$')
    QUALIFY row_number() OVER (PARTITION BY subjectkey ORDER BY row_pos, form_file) = 1
),
csv AS (
    SELECT subject_id,
           coalesce(CASE WHEN regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(v, '%d/%m/%Y') AS DATE) END,
                    CASE WHEN regexp_full_match(substr(v, 1, 10), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN CAST(try_strptime(substr(v, 1, 10), '%d/%m/%Y') AS DATE) END) AS consent_date
    FROM csv_first
),
enrolment AS (
    SELECT subjectkey AS subject_id,
           CASE WHEN regexp_full_match(trim(consent_received, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(consent_received, ' ' || chr(9) || chr(13) || chr(10)), '%d/%m/%Y') AS DATE) END AS enrolled
    FROM client_status
),
consent AS (
    SELECT subject_id, consent_date FROM form_system
    UNION ALL
    SELECT c.subject_id, CASE WHEN e.enrolled < c.consent_date THEN e.enrolled ELSE c.consent_date END
    FROM csv c LEFT JOIN enrolment e USING (subject_id)
    WHERE c.consent_date IS NOT NULL AND c.subject_id NOT IN (SELECT subject_id FROM form_system)
),
summary AS (
    SELECT s.subject_id, s.visit,
           CAST(date_diff('day', k.consent_date, d.session_date) + 1 AS INTEGER) AS day,
           CAST((dayofweek(d.session_date) + 1) % 7 + 1 AS INTEGER) AS weekday,
           mpract_system_status, mpract_manual_status, spcptn90_system_status, spcptn90_manual_status, er40_system_status, er40_manual_status, sfnb2_system_status, sfnb2_manual_status, digsym_system_status, digsym_manual_status, volt_system_status, volt_manual_status, sctap_system_status, sctap_manual_status, pllt_system_status, pllt_manual_status
    FROM statuses s
    JOIN consent k USING (subject_id)
    LEFT JOIN visit_dates d USING (subject_id, visit)
)
