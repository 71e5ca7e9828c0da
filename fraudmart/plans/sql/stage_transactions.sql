-- Valid raw transaction rows, typed; repeats kept.
SELECT transaction_id AS trans_id,
       date_trunc('second', trans_date + INTERVAL 500 MILLISECOND) AS trans_date,
       card_num, oper_type,
       TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt,
       oper_result, terminal,
       strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS business_date
FROM txn_drops
WHERE coalesce(regexp_full_match(replace(amount, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) IS NOT NULL, false) AND coalesce(length(transaction_id) <= 200, true) AND coalesce(length(card_num) <= 20, true) AND coalesce(length(oper_type) <= 200, true) AND coalesce(length(oper_result) <= 200, true) AND coalesce(length(terminal) <= 200, true)
