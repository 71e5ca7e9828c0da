-- uses: quarantine_transactions
SELECT table_name, business_date, reason, count(*) AS rows FROM (
  SELECT 'txn_drops' AS table_name, business_date, reason FROM quarantine_transactions
  UNION ALL
  SELECT 'terminal_drops', strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE, 'length'
  FROM terminal_drops
  WHERE length(terminal_id) > 200 OR length(terminal_type) > 200 OR length(terminal_city) > 200
     OR length(terminal_address) > 200
  UNION ALL
  SELECT 'blacklist_drops', strptime(regexp_extract(drop_file, '_([0-9]{8})\.[^.]*$', 1), '%d%m%Y')::DATE, 'length'
  FROM blacklist_drops WHERE length(passport_num) > 200
  UNION ALL
  SELECT 'src_clients', CAST(NULL AS DATE), 'length' FROM src_clients
  WHERE length(client_id) > 10 OR length(last_name) > 20 OR length(first_name) > 20
     OR length(patronymic) > 20 OR length(passport_num) > 15 OR length(phone) > 18
  UNION ALL
  SELECT 'src_accounts', CAST(NULL AS DATE), 'length' FROM src_accounts
  WHERE length(account) > 20 OR length(client) > 10
  UNION ALL
  SELECT 'src_cards', CAST(NULL AS DATE), 'length' FROM src_cards
  WHERE length(card_num) - 1 > 20 OR length(account) > 20
) q
GROUP BY table_name, business_date, reason
