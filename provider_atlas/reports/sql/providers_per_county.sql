-- uses: clean_rows
SELECT county_fips, county_name, state_name, entity_type, taxonomy_grouping,
       taxonomy_classification, count(*) AS provider_count
FROM clean_rows
GROUP BY ALL
