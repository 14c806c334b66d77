SELECT * FROM (
    SELECT trim(npi, ' ') AS npi,
           CAST(try_strptime(trim(deactivation_date, ' '), '%m/%d/%Y') AS DATE) AS notified_date,
           trim(replacement_npi, ' ') AS replacement_npi, received_at
    FROM deactivations
    WHERE regexp_full_match(npi, ' *[0-9]{10} *')
      AND regexp_full_match(deactivation_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
)
WHERE year(notified_date) > 0
