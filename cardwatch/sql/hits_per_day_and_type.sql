SELECT CAST(l.trans_date AS DATE) AS trans_day, l.fraud_type_id, ft.fraud_type, count(*) AS hits
FROM ledger l JOIN fraud_types ft ON ft.fraud_type_id = l.fraud_type_id
GROUP BY 1, 2, 3
