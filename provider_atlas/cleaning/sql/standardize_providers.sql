-- uses: standard_rows
SELECT npi, entity_type_code, entity_type, entity_name,
       COLUMNS(lambda name: name LIKE 'provider%' AND name <> 'provider_phone')
FROM standard_rows
