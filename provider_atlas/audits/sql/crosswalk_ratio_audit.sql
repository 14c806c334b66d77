-- uses: crosswalk_shares, standard_rows
SELECT zip, count(*) AS row_count, count(DISTINCT county) AS county_count,
       count(*) - count(*) FILTER (tot_ratio BETWEEN 0 AND 1) AS bad_ratios,
       CAST(coalesce(sum(tot_ratio), 0) AS DECIMAL(25, 10)) AS ratio_sum,
       (SELECT count(*) FROM standard_rows p WHERE p.zip = s.zip) AS provider_count
FROM crosswalk_shares s
GROUP BY zip
HAVING bad_ratios > 0 OR ratio_sum NOT BETWEEN 0.999 AND 1.001
