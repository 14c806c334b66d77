-- The crosswalk with its four ratios as decimals.
SELECT zip, county,
       CASE WHEN regexp_full_match(COLUMNS('_ratio$'),
                                   ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(COLUMNS('_ratio$') AS DECIMAL(15, 10)) END
FROM zip_county
WHERE zip IS NOT NULL
