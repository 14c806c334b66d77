-- uses: clean_rows
SELECT county_fips, taxonomy_grouping, count(*) AS provider_count,
       count(*) / sum(count(*)) OVER (PARTITION BY county_fips) AS county_share,
       sum(count(*)) OVER (PARTITION BY taxonomy_grouping) / sum(count(*)) OVER ()
           AS national_share,
       county_share / national_share AS location_quotient
FROM clean_rows
WHERE county_fips IS NOT NULL AND taxonomy_grouping IS NOT NULL
GROUP BY county_fips, taxonomy_grouping
