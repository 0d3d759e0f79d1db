-- with: sound_exports
-- The records of the newest export, if it is sound.
SELECT table_name, typed
FROM export_outcomes
JOIN sound_exports USING (export_no)
WHERE export_no = (SELECT max(export_no) FROM export_lines)
