-- uses: standard_rows, crosswalk_shares
WITH pairs AS (
    SELECT zip, county, max(tot_ratio) AS weight FROM crosswalk_shares
    WHERE county IS NOT NULL GROUP BY ALL HAVING weight > 0
), shares AS (
    SELECT county, entity_type, weight / sum(weight) OVER (PARTITION BY npi) AS share,
           count(*) OVER (PARTITION BY npi) AS counties
    FROM standard_rows JOIN pairs USING (zip)
)
SELECT county AS county_fips, entity_type, sum(share) AS weighted_providers,
       count(*) AS possible_providers, count(*) FILTER (counties = 1) AS certain_providers
FROM shares
GROUP BY ALL
