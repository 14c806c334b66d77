-- uses: provider_slots
WITH held AS (
    SELECT npi, taxonomy_code AS code, count(*) OVER (PARTITION BY taxonomy_code) AS holders
    FROM (SELECT DISTINCT npi, taxonomy_code FROM provider_slots)
    WHERE taxonomy_code <> '' AND taxonomy_code IN (SELECT code FROM taxonomy_codes)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_count, a.holders AS a_count,
       b.holders AS b_count,
       count(*) * (SELECT count(DISTINCT npi) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.npi = b.npi AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 2
