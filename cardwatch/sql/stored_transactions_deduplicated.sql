, per_file AS (SELECT DISTINCT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_name,
                               file_date_computed FROM typed),
ranked_distinct AS (
  SELECT *, rank() OVER (PARTITION BY trans_id ORDER BY file_date_computed, file_name) AS r FROM per_file
)
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM ranked_distinct WHERE trans_id IS NULL OR r = 1
