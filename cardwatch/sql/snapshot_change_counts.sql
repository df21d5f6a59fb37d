, opened AS (
  SELECT v.terminal_id, v.flg, v.ef,
         lag(v.flg) OVER (PARTITION BY v.terminal_id ORDER BY v.ef) AS prev_flg,
         count(*) OVER (PARTITION BY v.terminal_id ORDER BY v.ef ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nth,
         EXISTS (SELECT 1 FROM terminal_history h WHERE h.terminal_id = v.terminal_id) AS stored
  FROM versions v
),
kinds AS (
  SELECT CAST(ef AS DATE) AS snapshot_date,
         CASE WHEN flg = 1 THEN 'deleted' WHEN nth = 1 AND NOT stored THEN 'new' ELSE 'changed' END AS kind
  FROM opened WHERE CAST(ef AS DATE) IN (SELECT d FROM snap_days)
    AND NOT (stored AND ef IN (SELECT effective_from FROM terminal_history h WHERE h.terminal_id = opened.terminal_id))
)
SELECT sd.d AS snapshot_date,
       (SELECT count(*) FROM kinds k WHERE k.snapshot_date = sd.d AND kind = 'new') AS new_count,
       (SELECT count(*) FROM kinds k WHERE k.snapshot_date = sd.d AND kind = 'changed') AS changed_count,
       (SELECT count(*) FROM kinds k WHERE k.snapshot_date = sd.d AND kind = 'deleted') AS deleted_count,
       (SELECT count(DISTINCT terminal_id) FROM snaps s WHERE s.d = sd.d) AS listed
FROM snap_days sd
