-- Form timelines in dashboard layout: the five leading columns first, and a
-- missing day filled with the row's position in its file, in visit order.
WITH
-- include: current_cells
,
-- include: timelines
SELECT CAST(NULL AS VARCHAR) AS reftime,
       CAST(coalesce(day, row_number() OVER (PARTITION BY file_name ORDER BY visit_ord)) AS INTEGER) AS day,
       CAST(NULL AS VARCHAR) AS timeofday, CAST(NULL AS INTEGER) AS weekday,
       subject_id, form_name, visit
FROM timeline
