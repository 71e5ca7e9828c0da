-- uses: stage_terminals, snapshot
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       CAST(NULL AS TIMESTAMP) AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM stage_terminals
WHERE business_date = (SELECT min(strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE) FROM terminal_drops)
  AND (terminal_id IS NULL OR terminal_id IN (
       SELECT terminal_id FROM terminal_drops WHERE strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE = (SELECT d FROM snapshot)))
