, last AS (SELECT CAST(CAST(max(trans_date) AS DATE) AS TIMESTAMP) AS last_day FROM facts),
req AS (
  SELECT request_id, is_active,
         CASE WHEN regexp_full_match(start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(start_dt, '%Y-%m-%d %H:%M:%S') END AS s,
         CASE WHEN regexp_full_match(end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(end_dt, '%Y-%m-%d %H:%M:%S') END AS e
  FROM report_windows
),
judged AS (
  SELECT r.request_id, r.s, r.e, l.last_day,
         coalesce(r.is_active = '1' AND r.s IS NOT NULL AND r.e IS NOT NULL AND r.s < r.e AND r.s <= l.last_day, false) AS used
  FROM req r, last l
)
SELECT request_id,
       CASE WHEN last_day IS NULL THEN NULL WHEN used THEN s ELSE last_day END AS window_start,
       CASE WHEN last_day IS NULL THEN NULL WHEN used THEN least(e, last_day + INTERVAL 1 DAY)
            ELSE last_day + INTERVAL 1 DAY END AS window_end
FROM judged
