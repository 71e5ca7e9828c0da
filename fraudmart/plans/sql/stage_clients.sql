-- Client extract within the warehouse limits; update_dt takes create_dt.
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
       passport_valid_to, phone, create_dt AS update_dt
FROM src_clients
WHERE coalesce(length(client_id) <= 10, true) AND coalesce(length(last_name) <= 20, true) AND coalesce(length(first_name) <= 20, true)
  AND coalesce(length(patronymic) <= 20, true) AND coalesce(length(passport_num) <= 15, true) AND coalesce(length(phone) <= 18, true)
