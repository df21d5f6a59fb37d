SELECT 'stg_cards' AS table_name, count(*) AS row_count FROM bank_cards
UNION ALL SELECT 'stg_accounts', count(*) FROM bank_accounts
UNION ALL SELECT 'stg_clients', count(*) FROM bank_clients
UNION ALL SELECT 'meta_fraud_types', count(*) FROM fraud_types
