-- uses: clean_rows
SELECT npi, entity_name, state_name, data_quality_score, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS sample_weight
FROM clean_rows
WINDOW stratum AS (PARTITION BY state_name, data_quality_score)
QUALIFY row_number() OVER (stratum ORDER BY sha256(npi)) <= 20
