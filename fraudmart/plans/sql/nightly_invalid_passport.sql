-- uses: nightly_card_owners, stage_blacklist
SELECT co.business_date, min(co.trans_date) AS event_ts, co.passport, co.fio, co.phone
FROM nightly_card_owners co
WHERE co.oper_result = 'SUCCESS'
  AND (coalesce(CAST(co.passport_valid_to AS TIMESTAMP), TIMESTAMP '2900-01-01') < co.trans_date
       OR EXISTS (SELECT 1 FROM stage_blacklist b
                  WHERE b.business_date = co.business_date AND b.passport_num = co.passport))
GROUP BY co.business_date, co.passport, co.fio, co.phone
