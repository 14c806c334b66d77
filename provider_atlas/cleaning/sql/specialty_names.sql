SELECT code,
       left(grouping_name, 100) AS taxonomy_grouping,
       left(classification, 100) AS taxonomy_classification,
       left(specialization, 100) AS taxonomy_specialization
FROM taxonomy_codes
