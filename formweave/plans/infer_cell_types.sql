-- Typed, canonical values of every non-blank cell of both feeds.  After
-- trimming, the first match wins: integer (leading zeros dropped), decimal
-- with one dot (shortest text, at least one digit each side), then the
-- dialect's dates (form system: yyyy-MM-dd, H:M on 1900-01-01, yyyy-MM-dd
-- H:M; CSV: 10-character M/d/yyyy then d/M/yyyy, longer d/M/yyyy h:m:s AM),
-- rendered yyyy-MM-ddTHH:mm:ss; anything else is a string.
WITH raw AS (
    SELECT subject_id, 'redcap_cells' AS source, variable,
           trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)) AS v, false AS csv
    FROM redcap_cells
    UNION ALL
    SELECT subjectkey, 'rpms_cells', column_name,
           trim(raw_value, ' ' || chr(9) || chr(13) || chr(10)), true
    FROM rpms_cells
),
parts AS (
    SELECT *,
           regexp_full_match(v, '-?[0-9]+') AS is_int,
           regexp_full_match(v, '-?([0-9]+\.[0-9]*|\.[0-9]+)') AS is_float,
           starts_with(v, '-') AS neg,
           CASE WHEN NOT csv THEN coalesce(
                    CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(v, '[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime('1900-01-01 ' || v, '%Y-%m-%d %H:%M') END,
                    CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(v, '%Y-%m-%d %H:%M') END)
                ELSE coalesce(
                    CASE WHEN length(v) = 10 AND regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN coalesce(try_strptime(v, '%m/%d/%Y'), try_strptime(v, '%d/%m/%Y')) END,
                    CASE WHEN length(v) > 10 AND regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AP]M')
                         THEN try_strptime(v, '%d/%m/%Y %I:%M:%S %p') END)
           END AS ts
    FROM raw WHERE v <> ''
),
canon AS (
    SELECT *,
           coalesce(nullif(ltrim(ltrim(v, '-'), '0'), ''), '0') AS int_digits,
           coalesce(nullif(ltrim(split_part(ltrim(v, '-'), '.', 1), '0'), ''), '0') || '.'
               || coalesce(nullif(rtrim(split_part(ltrim(v, '-'), '.', 2), '0'), ''), '0') AS float_text
    FROM parts
)
SELECT subject_id, source, variable,
       CASE WHEN is_int THEN CASE WHEN neg AND int_digits <> '0' THEN '-' || int_digits ELSE int_digits END
            WHEN is_float THEN CASE WHEN neg AND float_text <> '0.0' THEN '-' || float_text ELSE float_text END
            WHEN ts IS NOT NULL THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE v END AS value,
       CASE WHEN is_int THEN 'int' WHEN is_float THEN 'float' WHEN ts IS NOT NULL THEN 'datetime' ELSE 'string' END AS value_type
FROM canon
