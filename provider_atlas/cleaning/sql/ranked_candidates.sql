-- uses: crosswalk_shares, named_counties
SELECT s.* EXCLUDE (county), county AS county_fips, countyname_fips AS county_name, state_name,
       population,
       row_number() OVER (
           PARTITION BY zip
           ORDER BY population DESC, tot_ratio DESC, county, countyname_fips, state_name
       ) AS place
FROM crosswalk_shares s LEFT JOIN named_counties ON fipscounty = county
