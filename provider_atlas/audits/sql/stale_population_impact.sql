-- uses: zip_best_county, standard_rows
WITH latest AS (
    SELECT fipscounty, first(population ORDER BY created_at DESC, population DESC) AS residents
    FROM county_names
    JOIN county_population
        ON state_fips = left(fipscounty, 2) AND county_fips = right(fipscounty, 3)
    WHERE population >= 0
    GROUP BY fipscounty
), proposed AS (
    SELECT zip, first(county ORDER BY residents DESC, tot_ratio DESC, county) AS new_county_fips
    FROM crosswalk_shares LEFT JOIN latest ON fipscounty = county
    GROUP BY zip
)
SELECT zip, 'reassigned' AS change, county_fips, new_county_fips,
       (SELECT count(*) FROM standard_rows p WHERE p.zip = proposed.zip) AS provider_count
FROM zip_best_county JOIN proposed USING (zip)
WHERE county_fips IS DISTINCT FROM new_county_fips
