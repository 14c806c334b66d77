-- uses: clean_rows
SELECT CASE grouping(state_name, county_fips) WHEN 0 THEN 'county' WHEN 1 THEN 'state'
            ELSE 'nation' END AS area_level,
       state_name, county_fips, count(*) AS provider_count,
       count(*) FILTER (entity_type_code = 1) AS individuals,
       count(*) FILTER (entity_type_code = 2) AS organizations,
       count(DISTINCT nullif(primary_taxonomy_code, '')) AS specialties,
       count(DISTINCT zip) AS zips
FROM clean_rows
GROUP BY ROLLUP (state_name, county_fips)
