, h AS (SELECT * FROM terminal_history WHERE terminal_id IS NOT NULL),
opens AS (SELECT terminal_id, count(CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' THEN 1 END) AS n
          FROM h GROUP BY 1),
ordered AS (SELECT *, lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from, effective_to) AS nxt,
                   max(effective_to) OVER (PARTITION BY terminal_id ORDER BY effective_from, effective_to
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
            FROM h)
SELECT terminal_id, 'open_count' AS check_name, n AS offenders FROM opens WHERE n <> 1
UNION ALL SELECT terminal_id, 'reversed', count(*) FROM h WHERE effective_to < effective_from GROUP BY 1
UNION ALL SELECT terminal_id, 'overlap', count(*) FROM ordered WHERE effective_from <= prev_max GROUP BY 1
UNION ALL SELECT terminal_id, 'gap', count(*) FROM ordered
          WHERE nxt IS NOT NULL AND effective_to + INTERVAL 1 SECOND <> nxt GROUP BY 1
