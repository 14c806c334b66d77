-- uses: validated_records
WITH dates AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 7 DAY))::DATE AS day
    FROM provider_updates
    UNION SELECT file_date FROM provider_updates
)
SELECT day AS file_date, count(update_id) > 0 AS delivered,
       (SELECT count(*) FROM provider_updates u WHERE u.file_date = day) AS row_count,
       count(update_id) AS update_count, count(reason) AS rejected_count,
       count(*) FILTER (received_at::DATE - day > 7) AS late_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM dates LEFT JOIN validated_records ON file_date = day
GROUP BY day
