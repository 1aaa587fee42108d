-- Shared common table expressions: one row per CSV data row with its
-- completeness counts, and each CSV subject's arm from its consent row.
rpms_rows AS (
    SELECT subject_id, form_file, row_pos, w, wo, total, visit_code, grp, consent_text, mdate,
           regexp_replace(CASE WHEN starts_with(form_file, subject_id || '_')
                               THEN substr(form_file, length(subject_id) + 2) ELSE form_file END,
                          '\.csv(\.flat)?$', '') AS form_name
    FROM (SELECT subjectkey AS subject_id, form_file, row_pos,
                 count(DISTINCT CASE WHEN column_name NOT IN ('LastModifiedDate', 'subjectkey', 'interview_date',
                                                             'interview_age', 'gender', 'visit')
                                      AND trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) NOT IN ('', '-3', '-9')
                                     THEN column_name END) AS w,
                 count(DISTINCT CASE WHEN column_name NOT IN ('LastModifiedDate', 'subjectkey', 'interview_date',
                                                             'interview_age', 'gender', 'visit')
                                      AND trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) IN ('', '-3', '-9')
                                     THEN column_name END) AS wo,
                 count(DISTINCT column_name) AS total,
                 max(CASE WHEN column_name = 'visit' THEN trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) END) AS visit_code,
                 max(CASE WHEN column_name = 'group' THEN trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) END) AS grp,
                 max(CASE WHEN column_name = 'chric_consent_date' THEN trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) END) AS consent_text,
                 max(source_mdate) AS mdate
          FROM rpms_cells GROUP BY subjectkey, form_file, row_pos) r
),
rpms_arms AS (
    SELECT subject_id,
           CASE WHEN first(grp ORDER BY coalesce(CASE WHEN regexp_matches(substr(consent_text, 1, 10), '^\d{2}/\d{2}/\d{4}$')
                                                      THEN try_strptime(substr(consent_text, 1, 10), '%d/%m/%Y') END,
                                                 TIMESTAMP '9999-12-31'),
                                        row_pos, form_file) = 'HealthyControl' THEN 2 ELSE 1 END AS arm
    FROM rpms_rows WHERE form_name = 'informed_consent_run_sheet' GROUP BY subject_id
),
rpms_events AS (
    SELECT r.*, CASE try_cast(visit_code AS INTEGER)
                    WHEN 1 THEN 'screening' WHEN 2 THEN 'baseline'
                    WHEN 3 THEN 'month_1' WHEN 4 THEN 'month_2' WHEN 5 THEN 'month_3' WHEN 6 THEN 'month_4'
                    WHEN 7 THEN 'month_5' WHEN 8 THEN 'month_6' WHEN 9 THEN 'month_7' WHEN 10 THEN 'month_8'
                    WHEN 11 THEN 'month_9' WHEN 12 THEN 'month_10' WHEN 13 THEN 'month_11' WHEN 14 THEN 'month_12'
                    WHEN 15 THEN 'month_18' WHEN 16 THEN 'month_24' WHEN 98 THEN 'conversion'
                    WHEN 99 THEN 'floating_forms' ELSE 'unknown' END
                || '_arm_' || CAST(coalesce(a.arm, 1) AS VARCHAR) AS event_name
    FROM rpms_rows r LEFT JOIN rpms_arms a USING (subject_id)
),
rpms_forms AS (
    SELECT subject_id, form_name, event_name, w, wo, total
    FROM rpms_events
    QUALIFY row_number() OVER (PARTITION BY subject_id, form_name, event_name ORDER BY row_pos, form_file) = 1
)
