SELECT trans_id, trans_date, fraud_type_id,
       CASE WHEN trans_date < TIMESTAMP '2024-05-01 00:00:00' THEN DATE '2024-05-02'
            ELSE CAST(trans_date AS DATE) + 1 END AS create_dt
FROM ledger
