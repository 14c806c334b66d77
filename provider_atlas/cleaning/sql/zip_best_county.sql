-- uses: ranked_candidates
SELECT zip, county_fips, county_name, state_name, population,
       TRY_CAST(round(tot_ratio, 4) AS DECIMAL(5, 4)) AS zip_county_ratio
FROM ranked_candidates
WHERE place = 1
