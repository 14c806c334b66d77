-- uses: standard_rows
SELECT 'staged_providers' AS table_name, count(*) AS rows_before, 0 AS rows_after FROM providers
UNION ALL SELECT 'staged_taxonomy_codes', count(*), count(*) FROM taxonomy_codes
UNION ALL SELECT 'staged_zip_county', count(*), count(*) FROM zip_county
UNION ALL SELECT 'staged_county_names', count(*), count(*) FROM county_names
UNION ALL SELECT 'staged_county_population', count(*), count(*) FROM county_population
UNION ALL SELECT 'providers_clean', count(*), count(*) FROM standard_rows
