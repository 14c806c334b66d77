-- uses: stored_versions
SELECT * FROM stored_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY npi ORDER BY source_file_date DESC, source_update_id DESC
)
