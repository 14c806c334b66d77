-- uses: clean_table, valid_notices
SELECT clean_table.*, deactivation_date IS NULL AS is_active, deactivation_date
FROM clean_table
LEFT JOIN (SELECT npi, max(notified_date) AS deactivation_date FROM valid_notices GROUP BY npi)
    USING (npi)
