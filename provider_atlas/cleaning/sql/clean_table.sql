-- uses: stored_versions
-- The clean table without its timestamps.
SELECT * EXCLUDE (source_file_date, source_update_id)
FROM stored_versions
WHERE source_update_id IS NULL
