-- uses: export_rows
SELECT row_number() OVER (ORDER BY npi) AS row_position, npi,
       array_to_string([CASE WHEN regexp_matches(f, '^$|[,"\r\n]')
                             THEN '"' || replace(f, '"', '""') || '"'
                             ELSE coalesce(f, '') END FOR f IN fields], ',') AS csv_record
FROM (SELECT npi, list_value(*COLUMNS(*)) AS fields
      FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM export_rows))
