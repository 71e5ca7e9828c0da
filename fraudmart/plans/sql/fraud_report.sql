-- uses: fraud_invalid_passport, fraud_expired_account, fraud_city_hop, fraud_amount_probing, snapshot
SELECT CAST(event_ts AS DATE) AS event_dt, passport, fio, phone, '1' AS event_type, CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS DATE) AS report_dt FROM fraud_invalid_passport
UNION ALL
SELECT CAST(event_ts AS DATE), passport, fio, phone, '2', CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS DATE) FROM fraud_expired_account
UNION ALL
SELECT CAST(event_ts AS DATE), passport, fio, phone, '3', CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS DATE) FROM fraud_city_hop
UNION ALL
SELECT CAST(event_ts AS DATE), passport, fio, phone, '4', CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS DATE) FROM fraud_amount_probing
