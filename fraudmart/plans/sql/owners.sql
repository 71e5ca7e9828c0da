-- uses: dim_cards_build, dim_accounts_build, dim_clients_build
SELECT c.card_num, c.account_num, a.valid_to, cl.client_id, cl.passport_num AS passport,
       cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio,
       cl.phone, cl.passport_valid_to
FROM dim_cards_build c
JOIN dim_accounts_build a ON c.account_num = a.account_num
JOIN dim_clients_build cl ON a.client = cl.client_id
