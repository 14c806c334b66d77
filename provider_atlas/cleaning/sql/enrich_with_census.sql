-- uses: clean_rows, census_measures
WITH listed AS (
    SELECT DISTINCT fipscounty, population, median_income, median_home_value
    FROM county_names
    JOIN census_measures ON state_fips = left(fipscounty, 2) AND county_fips = right(fipscounty, 3)
)
SELECT npi, entity_type, county_fips, listed.population, median_income, median_home_value
FROM clean_rows LEFT JOIN listed ON fipscounty = county_fips
