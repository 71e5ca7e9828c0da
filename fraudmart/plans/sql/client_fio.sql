-- uses: dim_clients_build
SELECT client_id, last_name || ' ' || first_name || ' ' || patronymic AS fio FROM dim_clients_build
