-- uses: clean_rows
SELECT *, CAST(sum(new_providers) OVER so_far AS BIGINT) AS cumulative_providers,
       new_providers / nullif(cumulative_providers - new_providers, 0) AS growth_rate
FROM (SELECT county_fips, CAST(year(enumeration_date) AS INTEGER) AS registration_year,
             count(*) AS new_providers
      FROM clean_rows WHERE enumeration_date IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY county_fips ORDER BY registration_year)
