-- uses: specialty_names
WITH split AS (
    SELECT line_id,
           [nullif(replace(field[2:-2], '""', '"'), '')
            FOR field IN regexp_extract_all(line_text, '("[^"]*")+')] AS raw,
           [trim(field, ' ') FOR field IN raw] AS f
    FROM provider_csv_lines
    WHERE regexp_full_match(line_text, '("[^"]*")+(,("[^"]*")+){49}')
), picked AS (
    SELECT *,
           ltrim(f[2], '0') = '1' AS is_person,
           [f[7][:10], f[5][:100], f[6][:100], f[4][:100], f[8][:10], f[9][:50]]
               .list_filter(lambda part: part <> '') AS parts,
           list_position(raw[17:45:2], 'Y') AS marked,
           CASE WHEN marked IS NULL THEN coalesce(raw[16], raw[18], raw[20])
                ELSE raw[14 + 2 * marked] END AS primary_taxonomy_code
    FROM split
    WHERE regexp_full_match(raw[1], '[0-9]{10}') AND ltrim(f[2], '0') IN ('1', '2')
)
SELECT line_id, raw[1] AS npi, if(is_person, 'Provider', 'Facility') AS entity_type,
       left(if(is_person, trim(coalesce(array_to_string(parts, ' '), ''), ' '),
               coalesce(nullif(f[3], ''), 'Unknown Organization')), 200) AS entity_name,
       f[11][:100] AS provider_location_address_1, f[12][:100] AS provider_location_address_2,
       f[13][:100] AS provider_city, f[14][:50] AS provider_state,
       f[15][:10] AS provider_postal_code, primary_taxonomy_code, COLUMNS('^taxonomy_')
FROM picked LEFT JOIN specialty_names ON code = primary_taxonomy_code
