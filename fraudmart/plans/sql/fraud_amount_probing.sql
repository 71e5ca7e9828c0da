-- uses: card_lags, owners
SELECT l.trans_date AS event_ts, l.card_num, o.passport, o.fio, o.phone
FROM card_lags l JOIN owners o ON l.card_num = o.card_num
WHERE l.result_3 = 'SUCCESS' AND l.result_2 = 'REJECT' AND l.result_1 = 'REJECT' AND l.oper_result = 'REJECT'
  AND l.amt_3 > l.amt_2 AND l.amt_2 > l.amt_1 AND l.amt_1 > l.amt
  AND date_diff('second', l.trans_date_3, l.trans_date) <= 1200
