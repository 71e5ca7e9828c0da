-- uses: nightly_card_owners
SELECT business_date, min(trans_date) AS event_ts, passport, fio, phone
FROM nightly_card_owners
WHERE oper_result = 'SUCCESS' AND CAST(valid_to AS TIMESTAMP) < trans_date
GROUP BY business_date, passport, fio, phone
