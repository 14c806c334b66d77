-- uses: standard_rows, ranked_candidates
WITH best_of_county AS (
    SELECT * FROM ranked_candidates QUALIFY place = min(place) OVER (PARTITION BY zip, county_fips)
)
SELECT npi, CAST(row_number() OVER (PARTITION BY npi ORDER BY place) AS INTEGER) AS county_rank,
       zip, county_fips, county_name, state_name, population, tot_ratio
FROM standard_rows JOIN best_of_county USING (zip)
