SELECT f.trans_id, f.trans_date, f.terminal, h.terminal_type, h.terminal_city, h.deleted_flg
FROM facts f JOIN history h ON h.terminal_id = f.terminal AND f.trans_date BETWEEN h.effective_from AND h.effective_to
