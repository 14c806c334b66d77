-- uses: clean_rows
WITH spellings AS (
    SELECT fipscounty,
           translate(trim(unnest([state, state_name]), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM county_names
), stating AS (
    SELECT *, translate(trim(provider_state, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS stated
    FROM clean_rows SEMI JOIN county_names ON fipscounty = county_fips
    WHERE provider_state <> ''
)
SELECT npi, provider_state, provider_postal_code_clean, county_fips, state_name,
       EXISTS (SELECT 1 FROM zip_county z JOIN spellings ON fipscounty = county
               WHERE z.zip = stating.zip AND county <> county_fips AND spelling = stated)
           AS other_county_agrees
FROM stating ANTI JOIN spellings ON fipscounty = county_fips AND spelling = stated
