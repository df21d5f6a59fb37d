, per_row AS (SELECT file_name, terminal_id, terminal_type, terminal_city, terminal_address, count(*) AS n
              FROM feed_terminals GROUP BY ALL),
per_id AS (SELECT file_name, terminal_id, sum(n) AS rows, count(*) AS variants FROM per_row GROUP BY ALL)
SELECT file_name, sum(rows) AS row_count, count(terminal_id) AS distinct_ids, sum(rows) - sum(variants) AS repeated_rows,
       coalesce(sum(CASE WHEN terminal_id IS NULL THEN rows END), 0) AS null_ids,
       count(CASE WHEN terminal_id IS NOT NULL AND variants > 1 THEN 1 END) AS conflicting_ids,
       CASE WHEN count(CASE WHEN terminal_id IS NOT NULL AND variants > 1 THEN 1 END) > 0
              OR coalesce(sum(CASE WHEN terminal_id IS NULL THEN rows END), 0) > 0 THEN 'rejected' ELSE 'ok' END AS status
FROM per_id GROUP BY file_name
