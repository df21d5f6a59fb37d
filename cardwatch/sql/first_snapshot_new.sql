, s AS (SELECT DISTINCT terminal_id, terminal_type, terminal_city, terminal_address FROM feed_terminals
        WHERE file_name = 'terminals_01052024.xlsx')
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM terminal_history h WHERE h.terminal_id = s.terminal_id)
