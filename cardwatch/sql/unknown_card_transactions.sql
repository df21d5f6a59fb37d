SELECT DISTINCT trans_id, trans_date, card_num FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM bank_cards c WHERE c.card_num = f.card_num)
