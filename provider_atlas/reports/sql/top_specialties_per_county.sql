-- uses: clean_rows
SELECT county_fips,
       CAST(row_number() OVER (
           PARTITION BY county_fips ORDER BY count(*) DESC, primary_taxonomy_code
       ) AS INTEGER) AS specialty_rank,
       primary_taxonomy_code, taxonomy_classification, count(*) AS provider_count,
       count(*) / sum(count(*)) OVER (PARTITION BY county_fips) AS county_share
FROM clean_rows
WHERE county_fips IS NOT NULL AND has_primary_taxonomy
GROUP BY county_fips, primary_taxonomy_code, taxonomy_classification
QUALIFY specialty_rank <= 5
