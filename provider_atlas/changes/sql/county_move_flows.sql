-- uses: clean_versions
WITH steps AS (
    SELECT npi, file_date, county_fips AS to_county_fips,
           lag(county_fips) OVER (PARTITION BY npi ORDER BY file_date NULLS FIRST, update_id)
               AS from_county_fips
    FROM clean_versions
    WHERE county_fips IS NOT NULL
)
SELECT from_county_fips, to_county_fips, count(*) AS move_count,
       count(DISTINCT npi) AS provider_count,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM steps
WHERE from_county_fips <> to_county_fips
GROUP BY ALL
