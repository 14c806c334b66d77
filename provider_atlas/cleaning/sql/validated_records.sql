-- The rows of the full file and each update line once, with the reason for refusing them.
SELECT *,
       CASE WHEN length(npi) > 10 THEN 'npi_too_long'
            WHEN NOT coalesce(regexp_full_match(npi, '[0-9]{10}'), false) THEN 'bad_npi'
            WHEN NOT coalesce(regexp_full_match(trim(entity_type_code, ' '), '[0-9]+'), false)
                THEN 'bad_entity_code'
            WHEN ltrim(trim(entity_type_code, ' '), '0') NOT IN ('1', '2')
                THEN 'entity_code_out_of_range'
       END AS reason,
       list_value(*COLUMNS('taxonomy_code_[0-9]+$')) AS codes,
       list_value(*COLUMNS('taxonomy_switch_[0-9]+$')) AS switches
FROM (SELECT DISTINCT * FROM provider_updates UNION ALL BY NAME SELECT * FROM providers)
