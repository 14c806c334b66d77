-- uses: validated_records
SELECT npi, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN TRY_CAST(entity_type_code AS INTEGER) END AS entity_type_code
FROM validated_records
WHERE update_id IS NULL
