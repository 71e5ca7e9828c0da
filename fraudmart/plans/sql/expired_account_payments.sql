-- uses: card_owners
SELECT trans_id, trans_date, card_num, account_num, valid_to, passport
FROM card_owners
WHERE oper_result = 'SUCCESS' AND CAST(valid_to AS TIMESTAMP) < trans_date
