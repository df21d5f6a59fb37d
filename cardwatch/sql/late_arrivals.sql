SELECT DISTINCT trans_id, trans_date, file_name,
       CAST(date_diff('day', CAST(trans_date AS DATE), file_date_computed) AS INTEGER) AS days_late
FROM facts
WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL AND trans_date < CAST(file_date_computed AS TIMESTAMP)
