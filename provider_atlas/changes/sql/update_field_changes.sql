-- uses: standard_versions
WITH texts AS (
    SELECT npi, file_date, update_id, CAST(entity_type_code AS VARCHAR) AS entity_type_code,
           coalesce(primary_taxonomy_code, '') AS primary_taxonomy_code,
           coalesce(COLUMNS(lambda name: name LIKE 'provider%'
                    AND name NOT IN ('provider_phone', 'provider_postal_code_clean')), '')
    FROM standard_versions
), steps AS (
    SELECT *, lag(new_value) OVER (
        PARTITION BY npi, field_name ORDER BY file_date NULLS FIRST, update_id
    ) AS old_value
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (npi, file_date, update_id))
          INTO NAME field_name VALUE new_value)
)
SELECT file_date, field_name,
       count(*) FILTER (old_value = '') AS filled_count,
       count(*) FILTER (new_value = '') AS cleared_count,
       count(*) FILTER (old_value <> '' AND new_value <> '') AS altered_count
FROM steps
WHERE old_value <> new_value
GROUP BY ALL
