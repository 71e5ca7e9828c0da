-- Blacklist lines, passport first.
SELECT passport_num, entry_dt, strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date
FROM blacklist_drops
WHERE coalesce(length(passport_num) <= 200, true)
