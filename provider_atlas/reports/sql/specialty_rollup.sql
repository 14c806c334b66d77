-- uses: clean_rows
SELECT 1 AS tree_depth, taxonomy_grouping, NULL AS taxonomy_classification,
       NULL AS taxonomy_specialization, count(*) AS provider_count,
       count(DISTINCT county_fips) AS counties_served,
       count(*) / sum(count(*)) OVER () AS share_of_parent
FROM clean_rows GROUP BY 2
UNION ALL
SELECT 2, taxonomy_grouping, taxonomy_classification, NULL, count(*), count(DISTINCT county_fips),
       count(*) / sum(count(*)) OVER (PARTITION BY taxonomy_grouping)
FROM clean_rows GROUP BY 2, 3
UNION ALL
SELECT 3, taxonomy_grouping, taxonomy_classification, taxonomy_specialization, count(*),
       count(DISTINCT county_fips),
       count(*) / sum(count(*)) OVER (PARTITION BY taxonomy_grouping, taxonomy_classification)
FROM clean_rows GROUP BY 2, 3, 4
