-- uses: provider_slots, specialty_names
SELECT * EXCLUDE (code)
FROM provider_slots LEFT JOIN specialty_names ON code = taxonomy_code
WHERE taxonomy_code <> ''
