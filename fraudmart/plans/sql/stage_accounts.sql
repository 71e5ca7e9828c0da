-- Account extract renamed; update_dt takes create_dt.
SELECT account AS account_num, valid_to, client, create_dt AS update_dt
FROM src_accounts
WHERE coalesce(length(account) <= 20, true) AND coalesce(length(client) <= 10, true)
