-- uses: clean_rows, named_counties
WITH counties AS (
    SELECT fipscounty AS county_fips, countyname_fips AS county_name, state_name, population,
           (SELECT count(*) FROM clean_rows c WHERE c.county_fips = fipscounty) AS provider_count
    FROM named_counties
    WHERE fipscounty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fipscounty ORDER BY countyname_fips, state_name) = 1
)
SELECT *, CASE WHEN population > 0 THEN 10000 * provider_count / population END AS per_10k,
       CASE WHEN population > 0
            THEN CAST(rank() OVER (PARTITION BY state_name ORDER BY per_10k DESC) AS INTEGER)
       END AS state_rank
FROM counties
