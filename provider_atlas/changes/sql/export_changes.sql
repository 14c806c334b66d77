-- uses: export_versions, export_rows
WITH newest AS (
    SELECT * EXCLUDE (file_date, update_id) FROM export_versions
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file_date DESC, update_id DESC) = 1
), compared AS (
    SELECT newest.*, if(export_rows.npi IS NULL, 'added', 'changed') AS change_type,
           [name FOR name IN json_keys(to_json(newest))
            IF (to_json(newest) ->> name) IS DISTINCT FROM (to_json(export_rows) ->> name)] AS names
    FROM (FROM newest EXCEPT FROM export_rows) newest LEFT JOIN export_rows USING (npi)
)
SELECT * EXCLUDE (names),
       if(change_type = 'changed', array_to_string(names, ','), NULL) AS changed_columns
FROM compared
