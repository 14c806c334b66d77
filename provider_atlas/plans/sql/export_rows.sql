-- uses: export_versions
SELECT * EXCLUDE (file_date, update_id) FROM export_versions WHERE update_id IS NULL
