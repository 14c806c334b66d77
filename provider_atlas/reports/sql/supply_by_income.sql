-- uses: county_density, census_measures
WITH tiled AS (
    SELECT d.county_fips, d.population, median_income,
           CAST(ntile(5) OVER (ORDER BY median_income, d.county_fips) AS INTEGER) AS income_quintile
    FROM county_density d JOIN census_measures m
        ON m.state_fips = left(d.county_fips, 2) AND m.county_fips = right(d.county_fips, 3)
    WHERE d.population > 0 AND median_income IS NOT NULL
), quintiles AS (
    SELECT income_quintile, count(*) AS county_count, CAST(sum(population) AS BIGINT) AS residents,
           min(median_income) AS min_income, max(median_income) AS max_income
    FROM tiled GROUP BY ALL
)
SELECT income_quintile, taxonomy_grouping, county_count, residents AS population, min_income,
       max_income, count(*) AS provider_count, 10000 * count(*) / residents AS per_10k
FROM clean_rows JOIN tiled USING (county_fips) JOIN quintiles USING (income_quintile)
GROUP BY 1, 2, 3, 4, 5, 6
