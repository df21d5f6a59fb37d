SELECT DISTINCT trans_id, trans_date, terminal FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.terminal_id = f.terminal
                  AND f.trans_date BETWEEN h.effective_from AND h.effective_to)
