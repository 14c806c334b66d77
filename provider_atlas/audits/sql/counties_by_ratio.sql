-- uses: ranked_candidates
SELECT zip, ratio_name, county_fips AS county_by_ratio, ratio AS winning_ratio
FROM ranked_candidates
UNPIVOT INCLUDE NULLS (ratio FOR ratio_name IN (res_ratio, bus_ratio, oth_ratio, tot_ratio))
QUALIFY 1 = row_number() OVER (
    PARTITION BY zip, ratio_name ORDER BY ratio DESC, population DESC, county_fips
)
