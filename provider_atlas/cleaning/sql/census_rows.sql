-- Every data row of the usable census responses, and whether it is kept.
WITH parsed AS (
    SELECT payload_id, fetched_at,
           CASE WHEN json_valid(body) THEN from_json(body, '[["VARCHAR"]]') END AS matrix
    FROM census_payloads
), data_rows AS (
    SELECT payload_id, fetched_at, matrix[1] AS header, unnest(matrix[2:]) AS raw
    FROM parsed
    WHERE list_has_all(matrix[1], ['NAME', 'B01001_001E', 'state', 'county'])
      AND list_count(matrix) = len(matrix)
), stripped AS (
    SELECT *,
           [regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR cell IN raw]
               AS cells
    FROM data_rows
), named AS (
    SELECT *,
           [TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS INTEGER) FOR cell IN cells]
               AS numbers,
           cells[list_position(header, 'NAME')] AS area_name,
           cells[list_position(header, 'state')] AS state_fips,
           cells[list_position(header, 'county')] AS county_fips
    FROM stripped
)
SELECT payload_id, fetched_at, area_name, state_fips, county_fips,
       numbers[list_position(header, 'B01001_001E')] AS population,
       numbers[list_position(header, 'B19013_001E')] AS median_income,
       numbers[list_position(header, 'B25077_001E')] AS median_home_value,
       coalesce(len(raw) = len(header) AND population IS NOT NULL
                AND NOT regexp_matches(area_name || state_fips || county_fips, '[\t\r\n]')
                AND length(state_fips) <= 2 AND length(county_fips) <= 3, false) AS kept
FROM named
