-- uses: standard_rows
SELECT zip, primary_taxonomy_code, count(*) AS count_estimate,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_providers
FROM standard_rows
WHERE zip IS NOT NULL AND primary_taxonomy_code <> ''
GROUP BY zip, primary_taxonomy_code
QUALIFY 1000 * count_estimate >= total_providers
