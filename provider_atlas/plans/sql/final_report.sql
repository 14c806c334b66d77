-- uses: clean_rows
SELECT row_number() OVER (ORDER BY state_name, county_name, entity_name, npi) AS row_position,
       npi, ['Provider', 'Facility'][entity_type_code] AS entity_type, entity_name,
       COLUMNS('^provider_(location_address_.|city|state|postal_code)$'), county_name, state_name,
       primary_taxonomy_code, COLUMNS('^taxonomy_'), COLUMNS('^has_'), data_quality_score
FROM clean_rows
