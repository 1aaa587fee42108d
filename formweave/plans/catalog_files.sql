-- Export file names parsed as study-subject-type-range, type split on '_'.
WITH names AS (
    SELECT DISTINCT source_file AS file_name FROM redcap_cells
),
parts AS (
    SELECT file_name, string_split(split_part(file_name, '.', 1), '-') AS p FROM names
)
SELECT file_name, len(p) = 4 AS valid,
       CASE WHEN len(p) = 4 THEN p[1] END AS study,
       CASE WHEN len(p) = 4 THEN p[2] END AS subject,
       CASE WHEN len(p) = 4 THEN split_part(p[3], '_', 1) END AS data_type,
       CASE WHEN len(p) = 4 THEN nullif(split_part(p[3], '_', 2), '') END AS category,
       CASE WHEN len(p) = 4 AND len(string_split(p[3], '_')) > 2
            THEN array_to_string(string_split(p[3], '_')[3:], '_') END AS tags,
       CASE WHEN len(p) = 4 THEN p[4] END AS time_range
FROM parts
