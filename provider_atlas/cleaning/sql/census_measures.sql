-- uses: census_rows
SELECT state_fips, county_fips,
       first(population ORDER BY fetched_at DESC, payload_id DESC, population DESC)
           FILTER (population >= 0) AS population,
       first(median_income ORDER BY fetched_at DESC, payload_id DESC, median_income DESC)
           FILTER (median_income >= 0) AS median_income,
       first(median_home_value ORDER BY fetched_at DESC, payload_id DESC, median_home_value DESC)
           FILTER (median_home_value >= 0) AS median_home_value
FROM census_rows
WHERE kept
GROUP BY ALL
