-- Raw transaction rows that fail validation, with the first failing reason.
SELECT transaction_id, amount, drop_file,
       strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date,
       CASE WHEN NOT coalesce(regexp_full_match(replace(amount, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) IS NOT NULL, false) THEN 'amount' ELSE 'length' END AS reason
FROM txn_drops
WHERE NOT (coalesce(regexp_full_match(replace(amount, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) IS NOT NULL, false) AND coalesce(length(transaction_id) <= 200, true) AND coalesce(length(card_num) <= 20, true) AND coalesce(length(oper_type) <= 200, true) AND coalesce(length(oper_result) <= 200, true) AND coalesce(length(terminal) <= 200, true))
