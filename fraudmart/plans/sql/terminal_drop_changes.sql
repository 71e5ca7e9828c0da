-- Terminals added, removed or moved between consecutive daily drops.
WITH cities AS (
  SELECT DISTINCT strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date, terminal_id, terminal_city
  FROM terminal_drops WHERE terminal_id IS NOT NULL),
ids AS (SELECT business_date, terminal_id, CASE WHEN count(*) = 1 THEN min(terminal_city) END AS city
        FROM cities GROUP BY business_date, terminal_id),
days AS (SELECT DISTINCT business_date FROM ids),
compared AS (SELECT business_date FROM days WHERE business_date - INTERVAL 1 DAY IN (SELECT business_date FROM days))
SELECT a.business_date, a.terminal_id, 'added' AS change, CAST(NULL AS VARCHAR) AS city_before, a.city AS city_after
FROM ids a JOIN compared c ON a.business_date = c.business_date
WHERE NOT EXISTS (SELECT 1 FROM ids b WHERE b.terminal_id = a.terminal_id AND b.business_date = a.business_date - INTERVAL 1 DAY)
UNION ALL
SELECT c.business_date, b.terminal_id, 'removed', b.city, CAST(NULL AS VARCHAR)
FROM ids b JOIN compared c ON b.business_date = c.business_date - INTERVAL 1 DAY
WHERE NOT EXISTS (SELECT 1 FROM ids a WHERE a.terminal_id = b.terminal_id AND a.business_date = c.business_date)
UNION ALL
SELECT a.business_date, a.terminal_id, 'moved', b.city, a.city
FROM ids a JOIN compared c ON a.business_date = c.business_date
JOIN ids b ON b.terminal_id = a.terminal_id AND b.business_date = a.business_date - INTERVAL 1 DAY
WHERE EXISTS (SELECT 1 FROM cities x WHERE x.business_date = a.business_date AND x.terminal_id = a.terminal_id
              AND NOT EXISTS (SELECT 1 FROM cities y WHERE y.business_date = b.business_date
                              AND y.terminal_id = a.terminal_id AND y.terminal_city IS NOT DISTINCT FROM x.terminal_city))
   OR EXISTS (SELECT 1 FROM cities y WHERE y.business_date = b.business_date AND y.terminal_id = a.terminal_id
              AND NOT EXISTS (SELECT 1 FROM cities x WHERE x.business_date = a.business_date
                              AND x.terminal_id = a.terminal_id AND x.terminal_city IS NOT DISTINCT FROM y.terminal_city))
