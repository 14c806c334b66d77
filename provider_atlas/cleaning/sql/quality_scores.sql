-- uses: clean_rows
SELECT npi, COLUMNS('^has_'), data_quality_score FROM clean_rows
