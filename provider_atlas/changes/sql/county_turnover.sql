-- uses: apply_weekly_updates, clean_table, valid_notices
WITH compared AS (
    SELECT opening.npi IS NOT NULL AS known, npi IN (SELECT npi FROM valid_notices) AS notified,
           opening.county_fips AS old_county, closing.county_fips AS new_county
    FROM apply_weekly_updates closing LEFT JOIN clean_table opening USING (npi)
), entries (county_fips, entry) AS (
    SELECT old_county, 'opening' FROM compared WHERE known
    UNION ALL SELECT new_county, 'registered' FROM compared WHERE NOT known
    UNION ALL SELECT new_county, 'deactivated' FROM compared WHERE notified
    UNION ALL
    SELECT unnest([new_county, old_county]), unnest(['in', 'out'])
    FROM compared WHERE known AND old_county IS DISTINCT FROM new_county
)
SELECT county_fips,
       count(*) FILTER (entry = 'opening') AS opening_count,
       count(*) FILTER (entry = 'registered') AS registered,
       count(*) FILTER (entry = 'in') AS moved_in,
       count(*) FILTER (entry = 'out') AS moved_out,
       count(*) FILTER (entry = 'deactivated') AS deactivated,
       opening_count + registered + moved_in - moved_out - deactivated AS closing_count
FROM entries
GROUP BY county_fips
