-- Per subject and cognitive visit: system and manual status of each test
-- (first value by session and variable name, else 'Not Available'), the
-- study day of the visit's first dated session and its weekday (Saturday 1).
-- Sessions are placed at the run-sheet event of the same date, else at the
-- cognitive visit whose modal date is nearest (ties to the earlier visit).
WITH
-- include: current_cells
,
-- include: cognitive_summary_rows
SELECT * FROM summary
