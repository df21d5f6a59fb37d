SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       CASE WHEN transaction_date IS NOT NULL AND parsed_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM typed_all
WHERE (transaction_date IS NOT NULL AND parsed_date IS NULL) OR (amount IS NOT NULL AND parsed_amt IS NULL)
