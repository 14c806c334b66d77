-- uses: clean_versions
SELECT * FROM clean_versions WHERE update_id IS NULL
