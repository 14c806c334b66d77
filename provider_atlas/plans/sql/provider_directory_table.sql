-- uses: clean_rows
SELECT npi, state_name, county_fips, provider_postal_code_clean, provider_state, provider_city,
       entity_type_code, primary_taxonomy_code, provider_last_name, provider_organization_name,
       data_quality_score
FROM clean_rows
