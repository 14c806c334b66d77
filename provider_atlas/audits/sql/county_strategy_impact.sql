-- uses: counties_by_ratio, clean_rows
WITH both_rules AS (
    SELECT county_fips AS assigned, county_by_ratio AS alternative,
           unnest(list_distinct([county_fips, county_by_ratio])) AS county
    FROM clean_rows JOIN counties_by_ratio USING (zip)
    WHERE ratio_name = 'tot_ratio'
)
SELECT county AS county_fips,
       count(*) FILTER (county = assigned) AS by_population,
       count(*) FILTER (county = alternative) AS by_ratio,
       count(*) FILTER (county IS DISTINCT FROM assigned) AS gained,
       count(*) FILTER (county IS DISTINCT FROM alternative) AS lost
FROM both_rules
GROUP BY county
