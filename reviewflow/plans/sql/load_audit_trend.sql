-- Rejected rows per load day and validation message, zero where a day has none.
WITH m AS (SELECT unnest(['overall value out of range', 'review id is empty', 'review text is empty']) AS message)
SELECT CAST(inserted_time AT TIME ZONE 'UTC' AS DATE) AS load_day, message,
       count(*) FILTER (WHERE status = 'error' AND list_contains(error_desc, message)) AS rejected
FROM audit_log, m GROUP BY ALL
