-- uses: standard_versions
SELECT * FROM standard_versions WHERE update_id IS NULL
