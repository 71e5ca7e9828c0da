-- uses: stage_transactions, owners
SELECT t.trans_id, t.trans_date, t.card_num, t.amt, t.oper_result, o.account_num, o.valid_to,
       o.client_id, o.passport, o.fio, o.phone, o.passport_valid_to
FROM stage_transactions t JOIN owners o ON t.card_num = o.card_num
