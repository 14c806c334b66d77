-- uses: clean_rows
SELECT npi, primary_taxonomy_code,
       coalesce(codes[coalesce(list_position(switches, 'Y'), 1)], '') AS code_if_empty,
       data_quality_score,
       20 * (1 + (entity_name <> '')::INT + has_valid_zip::INT + (code_if_empty <> '')::INT
             + has_county_info::INT) AS score_if_empty
FROM clean_rows
WHERE score_if_empty <> data_quality_score OR code_if_empty <> coalesce(primary_taxonomy_code, '')
