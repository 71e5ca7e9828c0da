-- Terminal lines within the length limits.
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date
FROM terminal_drops
WHERE coalesce(length(terminal_id) <= 200, true) AND coalesce(length(terminal_type) <= 200, true) AND coalesce(length(terminal_city) <= 200, true) AND coalesce(length(terminal_address) <= 200, true)
