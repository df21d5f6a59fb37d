SELECT c.card_num, c.account, cl.client_id, cl.passport_num, cl.passport_valid_to, a.valid_to,
       concat_ws(' ', cl.last_name, cl.first_name, cl.patronymic) AS fio
FROM bank_cards c JOIN bank_accounts a ON c.account = a.account JOIN bank_clients cl ON a.client = cl.client_id
