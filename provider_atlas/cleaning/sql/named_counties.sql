-- Every county name row with the largest population loaded for its code.
SELECT n.*,
       (SELECT max(population) FROM county_population p
        WHERE p.state_fips = left(n.fipscounty, 2) AND p.county_fips = right(n.fipscounty, 3))
           AS population
FROM county_names n
