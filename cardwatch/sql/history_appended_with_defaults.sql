SELECT terminal_id, terminal_type, terminal_city, terminal_address, TIMESTAMP '2024-05-01 00:00:00' AS effective_from,
       TIMESTAMP '2999-12-31 23:59:59' AS effective_to, 0 AS deleted_flg
FROM feed_terminals WHERE file_name = 'terminals_01052024.xlsx'
