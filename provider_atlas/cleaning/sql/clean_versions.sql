-- uses: standard_versions, specialty_names, zip_best_county
-- Every accepted version of every provider, with specialty names, county, flags and score.
SELECT *,
       CAST(NULL AS VARCHAR) AS primary_taxonomy_switch,
       (provider_location_address_1 || provider_city || provider_state) IS NOT NULL
           AS has_complete_address,
       zip IS NOT NULL AS has_valid_zip,
       coalesce(length(primary_taxonomy_code), 0) > 0 AS has_primary_taxonomy,
       (county_fips || county_name) IS NOT NULL AS has_county_info,
       20 * ((entity_name <> '')::INT + has_complete_address::INT + has_valid_zip::INT
             + has_primary_taxonomy::INT + has_county_info::INT) AS data_quality_score
FROM standard_versions
LEFT JOIN specialty_names ON code = primary_taxonomy_code
LEFT JOIN zip_best_county USING (zip)
