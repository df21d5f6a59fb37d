, per_id AS (
  SELECT trans_id, count(DISTINCT file_name) AS files,
         arg_min(file_name, (file_date_computed, file_name)) AS first_file,
         count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS variants
  FROM typed WHERE trans_id IS NOT NULL GROUP BY trans_id
)
SELECT trans_id, first_file, CAST(files AS INTEGER) AS files, variants > 1 AS conflicting
FROM per_id WHERE files >= 2
