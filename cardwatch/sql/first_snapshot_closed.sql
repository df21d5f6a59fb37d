, s AS (SELECT DISTINCT terminal_id, terminal_type, terminal_city, terminal_address FROM feed_terminals
        WHERE file_name = 'terminals_01052024.xlsx'),
s_new AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM terminal_history h WHERE h.terminal_id = s.terminal_id)),
s_changed AS (SELECT * FROM s WHERE EXISTS (
  SELECT 1 FROM terminal_history h WHERE h.terminal_id = s.terminal_id
    AND h.effective_to = TIMESTAMP '2999-12-31 23:59:59'
    AND (h.deleted_flg = 1 OR s.terminal_type <> h.terminal_type OR s.terminal_city <> h.terminal_city OR s.terminal_address <> h.terminal_address))),
s_deleted AS (SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_history h
  WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 0
    AND NOT EXISTS (SELECT 1 FROM s WHERE s.terminal_id = h.terminal_id)),
closed AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
         CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' AND terminal_id IN
                   (SELECT terminal_id FROM s_changed UNION SELECT terminal_id FROM s_deleted)
              THEN TIMESTAMP '2024-04-30 23:59:59' ELSE effective_to END AS effective_to, deleted_flg
  FROM terminal_history),
opened AS (
  SELECT *, TIMESTAMP '2024-05-01 00:00:00' AS effective_from, TIMESTAMP '2999-12-31 23:59:59' AS effective_to,
         0 AS deleted_flg FROM s_new
  UNION ALL SELECT *, TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2999-12-31 23:59:59', 0 FROM s_changed
  UNION ALL SELECT *, TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2999-12-31 23:59:59', 1 FROM s_deleted)
SELECT * FROM closed
