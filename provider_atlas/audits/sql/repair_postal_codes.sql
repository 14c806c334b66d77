-- uses: clean_rows
WITH repaired AS (
    SELECT npi, provider_postal_code, provider_postal_code_clean, county_fips,
           lpad(provider_postal_code, if(length(provider_postal_code) < 5, 5, 9), '0')[:5]
               AS repaired_zip
    FROM clean_rows
    WHERE regexp_full_match(provider_postal_code, '[0-9]+')
      AND length(provider_postal_code) IN (3, 4, 7, 8)
)
SELECT repaired.*, best.county_fips AS repaired_county_fips,
       best.county_fips IS DISTINCT FROM repaired.county_fips AS county_changed
FROM repaired LEFT JOIN zip_best_county best ON zip = repaired_zip
