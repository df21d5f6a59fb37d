-- Shared definitions: the run clock, accepted deliveries, typed rows, stored facts,
-- the blacklist and the terminal history after folding every accepted snapshot.
run AS (SELECT TIMESTAMP '2024-05-15 06:00:00' AS run_ts),
discovered AS (
  SELECT file_name,
         regexp_extract(file_name, '^(transactions|passport_blacklist|terminals)_([0-9]{8})\.(txt|csv|xlsx)$', 1) AS info_type,
         regexp_extract(file_name, '^(transactions|passport_blacklist|terminals)_([0-9]{8})\.(txt|csv|xlsx)$', 2) AS file_date,
         regexp_extract(file_name, '^(transactions|passport_blacklist|terminals)_([0-9]{8})\.(txt|csv|xlsx)$', 3) AS data_format,
         size_bytes, modified_at
  FROM landing_files
  WHERE regexp_full_match(file_name, '(transactions|passport_blacklist|terminals)_[0-9]{8}\.(txt|csv|xlsx)')
),
dated AS (
  SELECT *, CASE WHEN year(try_strptime(file_date, '%d%m%Y')) >= 1
                 THEN CAST(try_strptime(file_date, '%d%m%Y') AS DATE) END AS file_date_computed
  FROM discovered
),
hwm AS (SELECT coalesce(max(effective_from), TIMESTAMP '1900-01-01 00:00:00') AS hwm FROM terminal_history),
validated AS (
  SELECT d.*,
         CASE WHEN d.file_date_computed IS NULL THEN 'invalid_date'
              WHEN CAST(d.file_date_computed AS TIMESTAMP) > (SELECT run_ts FROM run) THEN 'future_date'
              WHEN d.info_type = 'terminals' AND (
                   CAST(d.file_date_computed AS TIMESTAMP) <= (SELECT hwm FROM hwm)
                   OR EXISTS (SELECT 1 FROM dated o WHERE o.info_type = 'terminals'
                              AND o.file_date_computed = d.file_date_computed AND o.file_name < d.file_name))
                THEN 'stale_terminals'
         END AS error
  FROM dated d
),
loadable AS (SELECT * FROM validated WHERE error IS NULL AND size_bytes <> 0),
typed_all AS (
  SELECT t.*, l.file_date_computed,
         CASE WHEN regexp_full_match(t.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(t.transaction_date, '%Y-%m-%d %H:%M:%S') END AS parsed_date,
         CASE WHEN regexp_full_match(replace(t.amount, ',', '.'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(TRY_CAST(replace(t.amount, ',', '.') AS DECIMAL(38,10)) AS DECIMAL(14,2)) END AS parsed_amt
  FROM feed_transactions t JOIN loadable l ON t.file_name = l.file_name AND l.info_type = 'transactions'
),
typed AS (
  SELECT transaction_id AS trans_id, parsed_date AS trans_date, card_num, oper_type, parsed_amt AS amt,
         oper_result, terminal, file_name, file_date_computed
  FROM typed_all
  WHERE (transaction_date IS NULL OR parsed_date IS NOT NULL) AND (amount IS NULL OR parsed_amt IS NOT NULL)
),
ranked_facts AS (
  SELECT *, rank() OVER (PARTITION BY trans_id ORDER BY file_date_computed, file_name) AS delivery_rank FROM typed
),
facts AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_name, file_date_computed
  FROM ranked_facts WHERE trans_id IS NULL OR delivery_rank = 1
),
bl_typed AS (
  SELECT b.passport AS passport_num,
         CASE WHEN regexp_full_match(b.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN TRY_CAST(substr(b.date, 1, 10) AS DATE) END AS entry_dt,
         b.date AS raw_date, b.file_name, l.file_date_computed
  FROM feed_blacklist b JOIN loadable l ON b.file_name = l.file_name AND l.info_type = 'passport_blacklist'
),
bl_ranked AS (
  SELECT *, rank() OVER (PARTITION BY passport_num ORDER BY file_date_computed, file_name) AS delivery_rank
  FROM bl_typed WHERE raw_date IS NULL OR entry_dt IS NOT NULL
),
blacklist AS (SELECT passport_num, entry_dt FROM bl_ranked WHERE passport_num IS NULL OR delivery_rank = 1),
snaps AS (
  SELECT DISTINCT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address, l.file_date_computed AS d
  FROM feed_terminals s JOIN loadable l ON s.file_name = l.file_name AND l.info_type = 'terminals'
),
snap_days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS k
  FROM (SELECT DISTINCT file_date_computed AS d FROM loadable WHERE info_type = 'terminals')
),
snap_rows AS (SELECT s.*, sd.k FROM snaps s JOIN snap_days sd USING (d)),
all_ids AS (
  SELECT terminal_id FROM terminal_history WHERE terminal_id IS NOT NULL
  UNION SELECT terminal_id FROM snaps WHERE terminal_id IS NOT NULL
),
state0 AS (
  SELECT 0 AS k, i.terminal_id, h.terminal_type AS ty, h.terminal_city AS ci, h.terminal_address AS ad,
         h.deleted_flg AS flg, h.effective_from AS ef, h.terminal_id IS NOT NULL AS ex
  FROM all_ids i LEFT JOIN terminal_history h
    ON h.terminal_id = i.terminal_id AND h.effective_to = TIMESTAMP '2999-12-31 23:59:59'
),
state AS (
  SELECT * FROM state0
  UNION ALL
  SELECT st.k + 1, st.terminal_id,
         CASE WHEN s.terminal_id IS NOT NULL AND (NOT st.ex OR st.flg = 1
                   OR coalesce(s.terminal_type <> st.ty, false) OR coalesce(s.terminal_city <> st.ci, false)
                   OR coalesce(s.terminal_address <> st.ad, false)) THEN s.terminal_type ELSE st.ty END,
         CASE WHEN s.terminal_id IS NOT NULL AND (NOT st.ex OR st.flg = 1
                   OR coalesce(s.terminal_type <> st.ty, false) OR coalesce(s.terminal_city <> st.ci, false)
                   OR coalesce(s.terminal_address <> st.ad, false)) THEN s.terminal_city ELSE st.ci END,
         CASE WHEN s.terminal_id IS NOT NULL AND (NOT st.ex OR st.flg = 1
                   OR coalesce(s.terminal_type <> st.ty, false) OR coalesce(s.terminal_city <> st.ci, false)
                   OR coalesce(s.terminal_address <> st.ad, false)) THEN s.terminal_address ELSE st.ad END,
         CASE WHEN s.terminal_id IS NOT NULL THEN 0 WHEN st.ex THEN 1 ELSE st.flg END,
         CASE WHEN s.terminal_id IS NOT NULL AND (NOT st.ex OR st.flg = 1
                   OR coalesce(s.terminal_type <> st.ty, false) OR coalesce(s.terminal_city <> st.ci, false)
                   OR coalesce(s.terminal_address <> st.ad, false)) THEN CAST(sd.d AS TIMESTAMP)
              WHEN s.terminal_id IS NULL AND st.ex AND st.flg = 0 THEN CAST(sd.d AS TIMESTAMP)
              ELSE st.ef END,
         st.ex OR s.terminal_id IS NOT NULL
  FROM state st
  JOIN snap_days sd ON sd.k = st.k + 1
  LEFT JOIN snap_rows s ON s.terminal_id = st.terminal_id AND s.k = st.k + 1
),
versions AS (
  SELECT DISTINCT terminal_id, ty, ci, ad, flg, ef FROM state WHERE ex
),
history AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from, effective_to, deleted_flg
  FROM terminal_history WHERE effective_to <> TIMESTAMP '2999-12-31 23:59:59' OR terminal_id IS NULL
  UNION ALL
  SELECT terminal_id, ty, ci, ad, ef,
         coalesce(lead(ef) OVER (PARTITION BY terminal_id ORDER BY ef) - INTERVAL 1 SECOND,
                  TIMESTAMP '2999-12-31 23:59:59'),
         flg
  FROM versions
),
win AS (SELECT __WINDOW__),
carded AS (SELECT f.*, c.account FROM facts f JOIN bank_cards c ON f.card_num = c.card_num),
contracted AS (SELECT cd.*, a.valid_to, a.client FROM carded cd JOIN bank_accounts a ON cd.account = a.account),
clientele AS (
  SELECT ct.*, cl.passport_num, cl.passport_valid_to
  FROM contracted ct JOIN bank_clients cl ON ct.client = cl.client_id
),
in_window AS (
  SELECT * FROM clientele WHERE trans_date >= (SELECT w_start FROM win) AND trans_date < (SELECT w_end FROM win)
),
hits_expired AS (
  SELECT trans_id, min(trans_date) AS trans_date, 1 AS fraud_type_id FROM in_window
  WHERE trans_id IS NOT NULL AND trans_date >= CAST(passport_valid_to + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY trans_id
),
hits_blocked AS (
  SELECT trans_id, min(trans_date) AS trans_date, 1 AS fraud_type_id FROM in_window w
  WHERE trans_id IS NOT NULL AND EXISTS (SELECT 1 FROM blacklist b WHERE b.passport_num = w.passport_num)
  GROUP BY trans_id
),
hits_blocked_since AS (
  SELECT trans_id, min(trans_date) AS trans_date, 1 AS fraud_type_id FROM in_window w
  WHERE trans_id IS NOT NULL AND EXISTS (SELECT 1 FROM blacklist b WHERE b.passport_num = w.passport_num
                                         AND w.trans_date >= CAST(b.entry_dt AS TIMESTAMP))
  GROUP BY trans_id
),
hits_contract AS (
  SELECT trans_id, min(trans_date) AS trans_date, 2 AS fraud_type_id FROM contracted
  WHERE trans_id IS NOT NULL AND trans_date >= (SELECT w_start FROM win) AND trans_date < (SELECT w_end FROM win)
    AND trans_date >= CAST(valid_to + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY trans_id
),
located AS (
  SELECT cd.trans_id, cd.trans_date, cd.account, h.terminal_city
  FROM carded cd JOIN history h ON cd.terminal = h.terminal_id
   AND cd.trans_date BETWEEN h.effective_from AND h.effective_to
  WHERE cd.trans_date >= (SELECT w_start FROM win) - INTERVAL 1 HOUR AND cd.trans_date < (SELECT w_end FROM win)
),
city_seq AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM located WINDOW w AS (PARTITION BY account ORDER BY trans_date, trans_id NULLS LAST)
),
hits_cities AS (
  SELECT trans_id, min(trans_date) AS trans_date, 3 AS fraud_type_id FROM city_seq
  WHERE trans_id IS NOT NULL AND terminal_city <> prev_city AND trans_date - prev_date <= INTERVAL 60 MINUTE
  GROUP BY trans_id
),
attempts AS (
  SELECT * FROM carded WHERE oper_type IN ('PAYMENT', 'WITHDRAW')
    AND trans_date >= (SELECT w_start FROM win) - INTERVAL 20 MINUTE AND trans_date < (SELECT w_end FROM win)
),
attempt_seq AS (
  SELECT *, lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2, lag(amt, 3) OVER w AS a3,
         lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
         lag(trans_date, 2) OVER w AS d2, lag(trans_date, 3) OVER w AS d3
  FROM attempts WINDOW w AS (PARTITION BY account ORDER BY trans_date, trans_id NULLS LAST)
),
hits_amounts AS (
  SELECT trans_id, min(trans_date) AS trans_date, 4 AS fraud_type_id FROM attempt_seq
  WHERE trans_id IS NOT NULL AND a2 > a1 AND a1 > amt AND r2 = 'REJECT' AND r1 = 'REJECT'
    AND oper_result = 'SUCCESS' AND trans_date - d2 <= INTERVAL 20 MINUTE
  GROUP BY trans_id
),
hits_amounts4 AS (
  SELECT trans_id, min(trans_date) AS trans_date, 4 AS fraud_type_id FROM attempt_seq
  WHERE trans_id IS NOT NULL AND a3 > a2 AND a2 > a1 AND a1 > amt AND r3 = 'REJECT' AND r2 = 'REJECT'
    AND r1 = 'REJECT' AND oper_result = 'SUCCESS' AND trans_date - d3 <= INTERVAL 20 MINUTE
  GROUP BY trans_id
),
ledger AS (
  SELECT trans_id, min(trans_date) AS trans_date, fraud_type_id, DATE '2024-05-15' AS create_dt,
         CAST(NULL AS DATE) AS update_dt
  FROM (SELECT * FROM hits_expired UNION ALL SELECT * FROM hits_blocked UNION ALL SELECT * FROM hits_contract
        UNION ALL SELECT * FROM hits_cities UNION ALL SELECT * FROM hits_amounts)
  GROUP BY trans_id, fraud_type_id
),
report AS (
  SELECT f.trans_date AS event_dt, cl.passport_num AS passport,
         concat_ws(' ', cl.last_name, cl.first_name, cl.patronymic) AS fio, cl.phone,
         ft.fraud_type AS event_type, (SELECT run_ts FROM run) AS report_dt
  FROM ledger l
  JOIN facts f ON f.trans_id = l.trans_id
  JOIN bank_cards c ON f.card_num = c.card_num
  JOIN bank_accounts a ON c.account = a.account
  JOIN bank_clients cl ON a.client = cl.client_id
  JOIN fraud_types ft ON ft.fraud_type_id = l.fraud_type_id
  WHERE l.trans_date >= (SELECT w_start FROM win) AND l.trans_date < (SELECT w_end FROM win)
)
