SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM facts
