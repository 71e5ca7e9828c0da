-- uses: card_owners, blacklist_snapshot
SELECT co.trans_id, co.trans_date, co.card_num, co.passport, b.first_listed
FROM card_owners co
JOIN (SELECT passport_num, min(entry_dt) AS first_listed FROM blacklist_snapshot
      WHERE passport_num IS NOT NULL GROUP BY passport_num) b ON co.passport = b.passport_num
WHERE co.oper_result = 'SUCCESS'
