-- The latest business date of the terminal drops.
SELECT max(strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE) AS d FROM terminal_drops
