-- uses: nightly_invalid_passport, nightly_expired_account, nightly_city_hop, nightly_amount_probing
-- Every night's report rows; a night's run time is the midnight after its business date.
SELECT business_date, CAST(event_ts AS DATE) AS event_dt, passport, fio, phone, '1' AS event_type,
       CAST(business_date + INTERVAL 1 DAY AS DATE) AS report_dt FROM nightly_invalid_passport
UNION ALL
SELECT business_date, CAST(event_ts AS DATE), passport, fio, phone, '2',
       CAST(business_date + INTERVAL 1 DAY AS DATE) FROM nightly_expired_account
UNION ALL
SELECT business_date, CAST(event_ts AS DATE), passport, fio, phone, '3',
       CAST(business_date + INTERVAL 1 DAY AS DATE) FROM nightly_city_hop
UNION ALL
SELECT business_date, CAST(event_ts AS DATE), passport, fio, phone, '4',
       CAST(business_date + INTERVAL 1 DAY AS DATE) FROM nightly_amount_probing
