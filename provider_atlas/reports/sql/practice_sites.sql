-- uses: clean_rows
SELECT zip, address_key, county_fips, count(*) AS provider_count,
       count(*) FILTER (entity_type_code = 1) AS individuals,
       count(*) FILTER (entity_type_code = 2) AS organizations,
       count(DISTINCT nullif(primary_taxonomy_code, '')) AS specialties
FROM clean_rows
WHERE site IS NOT NULL
GROUP BY ALL
