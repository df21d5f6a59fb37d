, owners AS (
  SELECT DISTINCT a.client AS client_id, l.trans_id
  FROM (SELECT DISTINCT trans_id FROM ledger) l
  JOIN facts f ON f.trans_id = l.trans_id
  JOIN bank_cards c ON c.card_num = f.card_num
  JOIN bank_accounts a ON a.account = c.account
  WHERE EXISTS (SELECT 1 FROM bank_clients cl WHERE cl.client_id = a.client)
),
counted AS (SELECT client_id, count(*) AS flagged FROM owners GROUP BY client_id),
names AS (SELECT client_id, min(concat_ws(' ', last_name, first_name, patronymic)) AS fio FROM bank_clients GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, client_id) AS INTEGER) AS place, c.client_id, n.fio, c.flagged
FROM counted c LEFT JOIN names n USING (client_id)
ORDER BY flagged DESC, client_id LIMIT 20
