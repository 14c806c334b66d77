-- uses: clean_versions
-- Every version in the 15 export columns.
SELECT npi, entity_type, entity_name, COLUMNS('^provider_(location_address_.|city|state)$'),
       provider_postal_code_clean, county_name, state_name, primary_taxonomy_code,
       COLUMNS('^taxonomy_'), data_quality_score, file_date, update_id
FROM clean_versions
