-- Cognitive sessions of each subject's latest export: date from the
-- interview date, else the first '|' part of the session date; battery
-- label or UNKNOWN; distinct variables with a value.
WITH latest AS (SELECT subject_id, max(source_mdate) AS m FROM cognitive_cells GROUP BY subject_id),
cells AS (
    SELECT DISTINCT c.subject_id, c.source_file, c.session_pos, c.variable,
           trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS value
    FROM cognitive_cells c JOIN latest l ON l.subject_id = c.subject_id AND c.source_mdate = l.m
    WHERE trim(c.raw_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
agg AS (
    SELECT subject_id, source_file, session_pos,
           min(value) FILTER (WHERE variable = 'interview_date') AS interview,
           min(value) FILTER (WHERE variable = 'session_date') AS session,
           min(value) FILTER (WHERE variable = 'battery') AS battery,
           count(DISTINCT variable) AS n_fields
    FROM cells GROUP BY subject_id, source_file, session_pos
)
SELECT subject_id, session_pos,
       coalesce(CASE WHEN regexp_full_match(interview, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(interview, '%Y-%m-%d') AS DATE) END,
                CASE WHEN regexp_full_match(split_part(session, '|', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(split_part(session, '|', 1), '%Y-%m-%d') AS DATE) END) AS session_date,
       CASE WHEN battery IN ('SPLLT', 'NOSPLLT', 'nda') THEN battery ELSE 'UNKNOWN' END AS battery,
       CAST(n_fields AS INTEGER) AS n_fields
FROM agg
