-- uses: card_owners
SELECT trans_id, trans_date, card_num, passport, passport_valid_to
FROM card_owners
WHERE oper_result = 'SUCCESS' AND CAST(passport_valid_to AS TIMESTAMP) < trans_date
