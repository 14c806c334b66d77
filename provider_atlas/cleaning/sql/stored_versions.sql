-- uses: clean_versions
-- Every version in the columns of the clean table.
SELECT npi, entity_type_code, entity_type, entity_name,
       COLUMNS(lambda name: name LIKE 'provider%' AND name <> 'provider_phone'),
       primary_taxonomy_code, primary_taxonomy_switch, COLUMNS('^taxonomy_'),
       county_fips, county_name, state_name, zip_county_ratio,
       COLUMNS('^has_'), data_quality_score,
       file_date AS source_file_date, update_id AS source_update_id
FROM clean_versions
