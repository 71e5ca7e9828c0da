-- Drop files by kind and business date.
SELECT drop_file, regexp_extract(drop_file, '^(.*)_([0-9]{8})\.[^.]*$', 1) AS kind,
       strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date, count(*) AS rows
FROM (SELECT drop_file FROM txn_drops UNION ALL SELECT drop_file FROM terminal_drops
      UNION ALL SELECT drop_file FROM blacklist_drops) d
GROUP BY drop_file
