-- uses: counties_by_ratio, zip_best_county
SELECT zip, ratio_name, county_fips AS county_by_population, county_by_ratio, winning_ratio
FROM counties_by_ratio JOIN zip_best_county USING (zip)
WHERE county_fips IS DISTINCT FROM county_by_ratio
