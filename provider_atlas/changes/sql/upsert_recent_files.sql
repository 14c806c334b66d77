-- uses: stored_versions, clean_table
WITH recent AS (SELECT DISTINCT file_date FROM provider_updates ORDER BY 1 DESC LIMIT 2),
winners AS (
    SELECT *,
           CASE WHEN source_update_id IS NULL THEN 'kept'
                WHEN npi IN (SELECT npi FROM clean_table) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM stored_versions
    WHERE source_update_id IS NULL OR source_file_date IN (FROM recent)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY npi ORDER BY source_file_date DESC, source_update_id DESC
    )
)
SELECT * EXCLUDE (source_file_date, source_update_id, outcome),
       if(outcome = 'inserted', TIMESTAMP '2025-11-03', TIMESTAMP '2025-04-14') AS created_at,
       if(outcome = 'kept', TIMESTAMP '2025-04-14', TIMESTAMP '2025-11-03') AS updated_at,
       outcome
FROM winners
