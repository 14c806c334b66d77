-- uses: valid_notices
WITH RECURSIVE links AS (
    SELECT npi, first(replacement_npi ORDER BY notified_date DESC, replacement_npi) AS target
    FROM valid_notices
    WHERE regexp_full_match(replacement_npi, '[0-9]{10}')
    GROUP BY npi
), ended AS (
    SELECT npi, target AS final_npi, 1 AS link_count
    FROM links WHERE target NOT IN (SELECT npi FROM links)
    UNION ALL
    SELECT links.npi, final_npi, link_count + 1 FROM links JOIN ended ON target = ended.npi
)
SELECT npi, target AS replacement_npi, final_npi, link_count, final_npi IS NULL AS in_loop
FROM links LEFT JOIN ended USING (npi)
