-- uses: export_rows
SELECT row_number() OVER (ORDER BY npi) AS row_position, *
FROM export_rows
QUALIFY row_position BETWEEN 501 AND 50500
