-- uses: standard_rows
SELECT npi, CAST(slot AS INTEGER) AS slot, codes[slot] AS taxonomy_code,
       switches[slot] AS primary_switch, slot IS NOT DISTINCT FROM primary_slot AS is_primary
FROM (SELECT *, unnest(range(1, 16)) AS slot FROM standard_rows)
