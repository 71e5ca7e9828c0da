-- uses: dim_clients_build, dim_accounts_build, dim_cards_build, dim_terminals_build
SELECT 'dim_clients' AS table_name, client_id AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM dim_clients_build WHERE client_id IS NOT NULL GROUP BY ALL) v
GROUP BY client_id HAVING sum(n) > 1
UNION ALL
SELECT 'dim_accounts' AS table_name, account_num AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM dim_accounts_build WHERE account_num IS NOT NULL GROUP BY ALL) v
GROUP BY account_num HAVING sum(n) > 1
UNION ALL
SELECT 'dim_cards' AS table_name, card_num AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM dim_cards_build WHERE card_num IS NOT NULL GROUP BY ALL) v
GROUP BY card_num HAVING sum(n) > 1
UNION ALL
SELECT 'dim_terminals' AS table_name, terminal_id AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM dim_terminals_build WHERE terminal_id IS NOT NULL GROUP BY ALL) v
GROUP BY terminal_id HAVING sum(n) > 1
