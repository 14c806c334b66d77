-- uses: clean_versions
WITH per_file AS (
    SELECT npi, file_date,
           struct_pack(entity_name, provider_location_address_1, provider_postal_code_clean,
                       county_fips, primary_taxonomy_code) AS state
    FROM clean_versions
    QUALIFY row_number() OVER (PARTITION BY npi, file_date ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM per_file
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY npi ORDER BY file_date NULLS FIRST)
)
SELECT npi, CAST(row_number() OVER in_time AS INTEGER) AS version_number, state.*,
       file_date AS valid_from, lead(file_date) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY npi ORDER BY file_date NULLS FIRST)
