-- uses: clean_versions, valid_notices
WITH dates AS (SELECT DISTINCT file_date AS as_of_date FROM provider_updates),
standing AS (
    SELECT as_of_date, npi, county_fips
    FROM dates JOIN clean_versions ON coalesce(file_date, '-infinity') <= as_of_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of_date, npi ORDER BY file_date DESC, update_id DESC
    )
), counts AS (
    SELECT as_of_date, county_fips, count(*) AS providers
    FROM standing s ANTI JOIN valid_notices n ON n.npi = s.npi AND notified_date <= as_of_date
    WHERE county_fips IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT county_fips, unnest((SELECT list(as_of_date) FROM dates)) AS as_of_date
    FROM counts
)
SELECT as_of_date, county_fips, coalesce(providers, 0) AS active_count,
       active_count - lag(active_count) OVER (PARTITION BY county_fips ORDER BY as_of_date)
           AS net_change
FROM grid LEFT JOIN counts USING (as_of_date, county_fips)
