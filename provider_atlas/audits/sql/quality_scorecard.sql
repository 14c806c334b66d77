-- uses: clean_rows
SELECT state_name, entity_type, count(*) AS provider_count,
       count(*) FILTER (entity_name = '') AS no_name,
       count(*) FILTER (NOT has_complete_address) AS no_address,
       count(*) FILTER (NOT has_valid_zip) AS no_zip,
       count(*) FILTER (NOT has_primary_taxonomy) AS no_taxonomy,
       count(*) FILTER (NOT has_county_info) AS no_county,
       count(*) FILTER (data_quality_score = 100) AS perfect,
       avg(data_quality_score) AS mean_score,
       list_sort(list(data_quality_score))[(count(*) + 1) // 2] AS median_score
FROM clean_rows
GROUP BY ALL
