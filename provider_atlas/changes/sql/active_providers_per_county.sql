-- uses: apply_weekly_updates, valid_notices, standard_rows
SELECT county_fips, entity_type, taxonomy_grouping,
       count(*) FILTER (NOT notified) AS active_count,
       count(*) FILTER (notified) AS deactivated_count,
       count(*) FILTER (NOT notified AND NOT known) AS new_active_count
FROM (SELECT *, npi IN (SELECT npi FROM valid_notices) AS notified,
             npi IN (SELECT npi FROM standard_rows) AS known
      FROM apply_weekly_updates)
GROUP BY ALL
