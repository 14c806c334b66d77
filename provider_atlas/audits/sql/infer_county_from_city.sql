-- uses: clean_rows
WITH towns AS (
    SELECT zip, county,
           translate(trim(COLUMNS('^usps'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM zip_county WHERE zip IS NOT NULL AND county IS NOT NULL
), unplaced AS (
    SELECT npi,
           translate(trim(COLUMNS('^provider_(city|state)$'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM clean_rows WHERE county_fips IS NULL
), support AS (
    SELECT npi, county, count(DISTINCT zip) AS zips
    FROM unplaced LEFT JOIN towns ON usps_zip_pref_city = nullif(provider_city, '')
                                 AND usps_zip_pref_state = nullif(provider_state, '')
    GROUP BY ALL
)
SELECT npi, first(county ORDER BY zips DESC, county) AS suggested_county_fips,
       max(zips) AS supporting_zips, count(county) AS candidate_counties
FROM support
GROUP BY npi
