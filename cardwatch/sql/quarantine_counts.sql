SELECT file_name,
       count(CASE WHEN transaction_date IS NOT NULL AND parsed_date IS NULL THEN 1 END) AS bad_date,
       count(CASE WHEN NOT (transaction_date IS NOT NULL AND parsed_date IS NULL)
                   AND amount IS NOT NULL AND parsed_amt IS NULL THEN 1 END) AS bad_amount
FROM typed_all
WHERE (transaction_date IS NOT NULL AND parsed_date IS NULL) OR (amount IS NOT NULL AND parsed_amt IS NULL)
GROUP BY file_name
