-- Every raw or source value longer than its warehouse column.
SELECT 'txn_drops' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key, CAST(length(transaction_id) AS INTEGER) AS length, 200 AS max_length FROM txn_drops WHERE length(transaction_id) > 200
UNION ALL
SELECT 'txn_drops' AS table_name, 'card_num' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key, CAST(length(card_num) AS INTEGER) AS length, 20 AS max_length FROM txn_drops WHERE length(card_num) > 20
UNION ALL
SELECT 'txn_drops' AS table_name, 'oper_type' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key, CAST(length(oper_type) AS INTEGER) AS length, 200 AS max_length FROM txn_drops WHERE length(oper_type) > 200
UNION ALL
SELECT 'txn_drops' AS table_name, 'oper_result' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key, CAST(length(oper_result) AS INTEGER) AS length, 200 AS max_length FROM txn_drops WHERE length(oper_result) > 200
UNION ALL
SELECT 'txn_drops' AS table_name, 'terminal' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key, CAST(length(terminal) AS INTEGER) AS length, 200 AS max_length FROM txn_drops WHERE length(terminal) > 200
UNION ALL
SELECT 'terminal_drops' AS table_name, 'terminal_id' AS column_name, CAST(terminal_id AS VARCHAR) AS row_key, CAST(length(terminal_id) AS INTEGER) AS length, 200 AS max_length FROM terminal_drops WHERE length(terminal_id) > 200
UNION ALL
SELECT 'terminal_drops' AS table_name, 'terminal_type' AS column_name, CAST(terminal_id AS VARCHAR) AS row_key, CAST(length(terminal_type) AS INTEGER) AS length, 200 AS max_length FROM terminal_drops WHERE length(terminal_type) > 200
UNION ALL
SELECT 'terminal_drops' AS table_name, 'terminal_city' AS column_name, CAST(terminal_id AS VARCHAR) AS row_key, CAST(length(terminal_city) AS INTEGER) AS length, 200 AS max_length FROM terminal_drops WHERE length(terminal_city) > 200
UNION ALL
SELECT 'terminal_drops' AS table_name, 'terminal_address' AS column_name, CAST(terminal_id AS VARCHAR) AS row_key, CAST(length(terminal_address) AS INTEGER) AS length, 200 AS max_length FROM terminal_drops WHERE length(terminal_address) > 200
UNION ALL
SELECT 'blacklist_drops' AS table_name, 'passport_num' AS column_name, CAST(entry_dt AS VARCHAR) AS row_key, CAST(length(passport_num) AS INTEGER) AS length, 200 AS max_length FROM blacklist_drops WHERE length(passport_num) > 200
UNION ALL
SELECT 'src_clients' AS table_name, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(client_id) AS INTEGER) AS length, 10 AS max_length FROM src_clients WHERE length(client_id) > 10
UNION ALL
SELECT 'src_clients' AS table_name, 'last_name' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(last_name) AS INTEGER) AS length, 20 AS max_length FROM src_clients WHERE length(last_name) > 20
UNION ALL
SELECT 'src_clients' AS table_name, 'first_name' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(first_name) AS INTEGER) AS length, 20 AS max_length FROM src_clients WHERE length(first_name) > 20
UNION ALL
SELECT 'src_clients' AS table_name, 'patronymic' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(patronymic) AS INTEGER) AS length, 20 AS max_length FROM src_clients WHERE length(patronymic) > 20
UNION ALL
SELECT 'src_clients' AS table_name, 'passport_num' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(passport_num) AS INTEGER) AS length, 15 AS max_length FROM src_clients WHERE length(passport_num) > 15
UNION ALL
SELECT 'src_clients' AS table_name, 'phone' AS column_name, CAST(client_id AS VARCHAR) AS row_key, CAST(length(phone) AS INTEGER) AS length, 18 AS max_length FROM src_clients WHERE length(phone) > 18
UNION ALL
SELECT 'src_accounts' AS table_name, 'account' AS column_name, CAST(account AS VARCHAR) AS row_key, CAST(length(account) AS INTEGER) AS length, 20 AS max_length FROM src_accounts WHERE length(account) > 20
UNION ALL
SELECT 'src_accounts' AS table_name, 'client' AS column_name, CAST(account AS VARCHAR) AS row_key, CAST(length(client) AS INTEGER) AS length, 10 AS max_length FROM src_accounts WHERE length(client) > 10
UNION ALL
SELECT 'src_cards' AS table_name, 'card_num' AS column_name, CAST(card_num AS VARCHAR) AS row_key, CAST(length(card_num) AS INTEGER) AS length, 21 AS max_length FROM src_cards WHERE length(card_num) > 21
UNION ALL
SELECT 'src_cards' AS table_name, 'account' AS column_name, CAST(card_num AS VARCHAR) AS row_key, CAST(length(account) AS INTEGER) AS length, 20 AS max_length FROM src_cards WHERE length(account) > 20
