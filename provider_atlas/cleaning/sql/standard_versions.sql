-- uses: validated_records
-- Every accepted version of every provider, standardized. The full file has a null update_id.
WITH cut AS (
    SELECT npi,
           CAST(ltrim(trim(entity_type_code, ' '), '0') AS INTEGER) AS entity_type_code,
           left(trim(provider_organization_name, ' '), 200) AS provider_organization_name,
           left(trim(provider_last_name, ' '), 100) AS provider_last_name,
           left(trim(COLUMNS('^provider_(first|middle)_name$'), ' '), 100),
           left(trim(COLUMNS('^provider_name_(prefix|suffix)$'), ' '), 10),
           left(trim(provider_credential, ' '), 50) AS provider_credential,
           left(trim(COLUMNS('^provider_other_organization_name$'), ' '), 200),
           left(trim(COLUMNS('^provider_(location_address_.|city)$'), ' '), 100),
           left(trim(provider_state, ' '), 50) AS provider_state,
           left(trim(provider_postal_code, ' '), 10) AS provider_postal_code,
           file_date, update_id, received_at, provider_phone, enumeration_date, last_update_date,
           codes, switches
    FROM validated_records
    WHERE reason IS NULL
)
SELECT *,
       ['Individual', 'Organization'][entity_type_code] AS entity_type,
       [provider_name_prefix, provider_first_name, provider_middle_name, provider_last_name,
        provider_name_suffix, provider_credential].list_filter(lambda part: part <> '') AS parts,
       left(CASE WHEN entity_type_code = 1 THEN trim(coalesce(array_to_string(parts, ' '), ''), ' ')
                 WHEN provider_organization_name <> '' THEN provider_organization_name
                 ELSE 'Unknown Organization' END, 200) AS entity_name,
       nullif(regexp_extract(provider_postal_code, '^[0-9]{5}'), '') AS provider_postal_code_clean,
       coalesce(list_position(switches, 'Y'),
                list_position([code IS NOT NULL FOR code IN codes[1:3]], true)) AS primary_slot,
       codes[primary_slot] AS primary_taxonomy_code,
       provider_postal_code_clean AS zip,
       regexp_extract_all(provider_location_address_1, '[A-Za-z0-9]+') AS address_words,
       nullif(upper(array_to_string(address_words, ' ')), '') AS address_key,
       zip || '/' || address_key AS site
FROM cut
