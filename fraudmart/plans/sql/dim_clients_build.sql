-- uses: stage_clients
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
       passport_valid_to, phone, update_dt AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM stage_clients
