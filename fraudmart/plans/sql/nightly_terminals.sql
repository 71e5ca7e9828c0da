-- uses: stage_terminals
-- Each night's terminal dimension: that night's staged lines, minus ids absent from its drop.
SELECT s.business_date, s.terminal_id, s.terminal_city
FROM stage_terminals s
WHERE s.terminal_id IS NULL
   OR EXISTS (SELECT 1 FROM terminal_drops d
              WHERE d.terminal_id = s.terminal_id AND strptime(regexp_extract(d.drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE = s.business_date)
