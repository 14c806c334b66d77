WITH keyed (table_name, key_1, key_2, key_size, content) AS (
    SELECT 'providers', npi, NULL, 1, to_json(t) FROM providers t
    UNION ALL SELECT 'provider_updates', npi, file_date::TEXT, 2, to_json(t) FROM provider_updates t
    UNION ALL SELECT 'deactivations', npi, NULL, 1, to_json(t) FROM deactivations t
    UNION ALL SELECT 'taxonomy_codes', code, NULL, 1, to_json(t) FROM taxonomy_codes t
    UNION ALL SELECT 'zip_county', zip, county, 2, to_json(t) FROM zip_county t
    UNION ALL SELECT 'county_names', fipscounty, NULL, 1, to_json(t) FROM county_names t
    UNION ALL
    SELECT 'county_population', state_fips, county_fips, 2, to_json(t) FROM county_population t
)
SELECT table_name, trim(key_1, ' ') AS key_1, trim(key_2, ' ') AS key_2, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY 1, 2, 3
HAVING count(*) > 1 OR bool_or(list_count([keyed.key_1, keyed.key_2]) < key_size)
