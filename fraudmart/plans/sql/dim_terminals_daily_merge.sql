-- uses: stage_terminals
-- A closed form of the day-by-day merge. A non-NULL id survives only if it is
-- in the last day's drop; its rows are those staged on the first day, within
-- its final unbroken run of days in the drops, on which it had valid lines.
-- NULL ids are inserted every day and never deleted.
WITH days AS (
  SELECT business_date, row_number() OVER (ORDER BY business_date) AS n
  FROM (SELECT DISTINCT strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date
        FROM terminal_drops) d),
present AS (
  SELECT DISTINCT t.terminal_id, days.n
  FROM terminal_drops t
  JOIN days ON strptime(regexp_extract(t.drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE = days.business_date
  WHERE t.terminal_id IS NOT NULL),
islands AS (
  SELECT terminal_id, n, n - row_number() OVER (PARTITION BY terminal_id ORDER BY n) AS g FROM present),
final_run AS (
  SELECT i.terminal_id, min(i.n) AS start_n
  FROM islands i
  JOIN (SELECT terminal_id, g FROM islands WHERE n = (SELECT max(n) FROM days)) last_island
    ON i.terminal_id = last_island.terminal_id AND i.g = last_island.g
  GROUP BY i.terminal_id),
valid AS (
  SELECT s.*, days.n FROM stage_terminals s JOIN days ON s.business_date = days.business_date),
first_valid AS (
  SELECT v.terminal_id, min(v.n) AS s
  FROM valid v JOIN final_run f ON v.terminal_id = f.terminal_id AND v.n >= f.start_n
  GROUP BY v.terminal_id)
SELECT v.terminal_id, v.terminal_type, v.terminal_city, v.terminal_address,
       CAST(NULL AS TIMESTAMP) AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM valid v JOIN first_valid f ON v.terminal_id = f.terminal_id AND v.n = f.s
UNION ALL
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)
FROM valid WHERE terminal_id IS NULL
