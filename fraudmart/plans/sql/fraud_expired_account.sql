-- uses: card_owners
SELECT min(trans_date) AS event_ts, passport, fio, phone
FROM card_owners
WHERE oper_result = 'SUCCESS' AND CAST(valid_to AS TIMESTAMP) < trans_date
GROUP BY passport, fio, phone
