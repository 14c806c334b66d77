-- uses: clean_rows, county_density
WITH inhabited AS (SELECT county_fips, population FROM county_density WHERE population > 0),
catchments AS (
    SELECT a.county AS county_fips, b.county AS member
    FROM zip_county a JOIN zip_county b USING (zip)
    WHERE a.county IN (SELECT county_fips FROM inhabited)
      AND b.county IN (SELECT county_fips FROM inhabited)
    UNION SELECT county_fips, county_fips FROM inhabited
),
offered AS (
    SELECT county_fips, taxonomy_grouping
    FROM clean_rows JOIN inhabited USING (county_fips) WHERE taxonomy_grouping IS NOT NULL
),
cells AS (
    SELECT *, (SELECT count(*) FROM offered o
               WHERE (o.county_fips, o.taxonomy_grouping) = (p.county_fips, g.taxonomy_grouping)) AS providers
    FROM (SELECT c.county_fips, sum(population) AS people
          FROM catchments c JOIN inhabited i ON i.county_fips = member GROUP BY ALL) p,
         (SELECT DISTINCT taxonomy_grouping FROM offered) g
)
SELECT own.county_fips, own.taxonomy_grouping, own.providers AS provider_count,
       CAST(sum(near.providers) AS BIGINT) AS reachable_providers,
       CAST(own.people AS BIGINT) AS catchment_population,
       10000 * sum(near.providers / near.people) AS access_per_10k
FROM cells own JOIN catchments USING (county_fips)
JOIN cells near ON near.county_fips = member AND near.taxonomy_grouping = own.taxonomy_grouping
GROUP BY ALL
