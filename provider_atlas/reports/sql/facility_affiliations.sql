-- uses: standard_rows
WITH senior AS (
    SELECT site, npi, entity_name, count(*) OVER (PARTITION BY site) AS organizations
    FROM standard_rows
    WHERE entity_type_code = 2
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY enumeration_date, npi) = 1
)
SELECT person.npi, senior.npi AS organization_npi, senior.entity_name AS organization_name,
       coalesce(organizations, 0) AS organization_count,
       greatest(count(person.site) OVER (PARTITION BY person.site) - 1, 0) AS colleague_count
FROM standard_rows person LEFT JOIN senior ON person.site = senior.site
WHERE entity_type_code = 1
