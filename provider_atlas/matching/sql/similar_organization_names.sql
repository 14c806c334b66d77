-- uses: standard_rows
WITH names AS (
    SELECT DISTINCT zip,
           upper(trim(regexp_replace(provider_organization_name, '[^A-Za-z0-9]+', ' ', 'g')))
               AS name
    FROM standard_rows WHERE entity_type_code = 2
), grams AS (
    SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM names WHERE length(name) >= 3
)
SELECT a.zip, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS name_similarity
FROM grams a JOIN grams b ON a.zip = b.zip AND a.name < b.name
WHERE name_similarity >= 0.7
