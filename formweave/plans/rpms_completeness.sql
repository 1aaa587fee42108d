-- Completeness counts of each CSV data row.
WITH
-- include: rpms_rows
SELECT form_file, row_pos, CAST(w AS INTEGER) AS variables_with_data,
       CAST(wo AS INTEGER) AS variables_without_data, CAST(total AS INTEGER) AS total_variables,
       100.0 * w / total AS percent_complete
FROM rpms_rows
