-- uses: county_density
WITH grid AS (
    SELECT county_fips, population,
           unnest((SELECT list_distinct(list(taxonomy_grouping)) FROM specialty_names))
               AS taxonomy_grouping
    FROM county_density WHERE population > 0
), counts AS (SELECT county_fips, taxonomy_grouping, count(*) AS n FROM clean_rows GROUP BY ALL)
SELECT county_fips, taxonomy_grouping, population,
       coalesce(sum(n) OVER whole, 0) * population / sum(population) OVER whole
           AS expected_providers
FROM grid LEFT JOIN counts USING (county_fips, taxonomy_grouping)
WINDOW whole AS (PARTITION BY taxonomy_grouping)
QUALIFY n IS NULL
