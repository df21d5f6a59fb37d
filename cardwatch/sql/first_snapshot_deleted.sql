, s AS (SELECT DISTINCT terminal_id FROM feed_terminals WHERE file_name = 'terminals_01052024.xlsx')
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_history h
WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 0
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.terminal_id = h.terminal_id)
