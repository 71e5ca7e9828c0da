-- uses: card_owners, blacklist_snapshot
SELECT min(trans_date) AS event_ts, passport, fio, phone
FROM card_owners
WHERE oper_result = 'SUCCESS'
  AND (coalesce(CAST(passport_valid_to AS TIMESTAMP), TIMESTAMP '2900-01-01') < trans_date
       OR passport IN (SELECT passport_num FROM blacklist_snapshot WHERE passport_num IS NOT NULL))
GROUP BY passport, fio, phone
