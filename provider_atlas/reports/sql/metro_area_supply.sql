-- uses: county_density
WITH placed AS (
    SELECT *, (SELECT min(cbsa_code) FROM county_names
               WHERE fipscounty = county_fips AND cbsa_code <> '') AS area
    FROM county_density
)
SELECT area AS cbsa_code,
       (SELECT min(cbsa_name) FROM county_names WHERE cbsa_code = area) AS cbsa_name,
       count(*) AS county_count, CAST(sum(provider_count) AS BIGINT) AS provider_count,
       CAST(sum(greatest(population, 0)) AS BIGINT) AS population,
       10000 * sum(provider_count) FILTER (population > 0)
           / sum(population) FILTER (population > 0) AS per_10k
FROM placed
GROUP BY area
