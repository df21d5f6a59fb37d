, s AS (SELECT DISTINCT terminal_id, terminal_type, terminal_city, terminal_address FROM feed_terminals
        WHERE file_name = 'terminals_01052024.xlsx')
SELECT * FROM s WHERE EXISTS (
  SELECT 1 FROM terminal_history h WHERE h.terminal_id = s.terminal_id
    AND h.effective_to = TIMESTAMP '2999-12-31 23:59:59'
    AND (h.deleted_flg = 1 OR s.terminal_type <> h.terminal_type OR s.terminal_city <> h.terminal_city
         OR s.terminal_address <> h.terminal_address))
