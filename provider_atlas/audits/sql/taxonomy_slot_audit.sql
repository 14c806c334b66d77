-- uses: provider_slots
WITH slots AS (
    SELECT npi, nullif(taxonomy_code, '') AS used, primary_switch = 'Y' AS marked
    FROM provider_slots
), counts AS (
    SELECT npi,
           if(bool_or(marked), 0, count(used)) AS no_primary,
           nullif(count(*) FILTER (marked), 1) AS several_primaries,
           count(*) FILTER (marked AND used IS NULL) AS primary_without_code,
           count(used) - count(DISTINCT used) AS repeated_code,
           count(used) - count(code) AS unlisted_code
    FROM slots LEFT JOIN taxonomy_codes ON code = used
    GROUP BY npi
)
SELECT npi, issue, CAST(slots AS INTEGER) AS slot_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (npi)) INTO NAME issue VALUE slots)
WHERE slots > 0
