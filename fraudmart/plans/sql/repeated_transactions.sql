-- Transaction ids on more than one raw row.
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT drop_file) AS drops,
       min(strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE) AS first_drop, max(strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE) AS last_drop
FROM txn_drops GROUP BY transaction_id HAVING count(*) > 1
