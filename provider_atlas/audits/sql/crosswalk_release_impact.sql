-- uses: zip_best_county, standard_rows
WITH proposed AS (
    SELECT zip, first(county ORDER BY population DESC, ratio DESC, county) AS new_county_fips
    FROM (SELECT *, TRY_CAST(regexp_extract(tot_ratio, '^[-+0-9.eE ]*[0-9.] *$') AS DECIMAL(15, 10))
                        AS ratio
          FROM zip_county_next WHERE zip IS NOT NULL)
    LEFT JOIN named_counties ON fipscounty = county
    GROUP BY zip
), changes AS (
    SELECT zip,
           CASE WHEN best.zip IS NULL THEN 'added' WHEN proposed.zip IS NULL THEN 'dropped'
                ELSE 'reassigned' END AS change,
           county_fips, new_county_fips
    FROM zip_best_county best FULL JOIN proposed USING (zip)
    WHERE county_fips IS DISTINCT FROM new_county_fips
)
SELECT *, (SELECT count(*) FROM standard_rows p WHERE p.zip = changes.zip) AS provider_count
FROM changes
