-- uses: clean_rows
SELECT npi, primary_taxonomy_code, COLUMNS('^taxonomy_') FROM clean_rows
