-- uses: clean_rows
WITH missing (lookup_name, missing_key, npi) AS (
    SELECT 'taxonomy_codes', primary_taxonomy_code, npi FROM clean_rows
    WHERE has_primary_taxonomy AND code IS NULL
    UNION ALL
    SELECT 'zip_county', zip, npi FROM clean_rows ANTI JOIN zip_county USING (zip)
    UNION ALL
    SELECT 'county_names', county_fips, npi
    FROM clean_rows ANTI JOIN county_names ON fipscounty = county_fips
    UNION ALL
    SELECT 'county_population', county_fips, npi
    FROM clean_rows SEMI JOIN county_names ON fipscounty = county_fips
    WHERE population IS NULL
)
SELECT lookup_name, missing_key, count(*) AS provider_count, min(npi) AS first_npi
FROM missing
WHERE missing_key IS NOT NULL
GROUP BY ALL
