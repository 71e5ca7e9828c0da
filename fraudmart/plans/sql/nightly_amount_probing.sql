-- uses: stage_transactions, owners
SELECT l.business_date, l.trans_date AS event_ts, o.passport, o.fio, o.phone
FROM (SELECT business_date, card_num, trans_date, amt, oper_result,
             lag(amt, 1) OVER w AS amt_1, lag(amt, 2) OVER w AS amt_2, lag(amt, 3) OVER w AS amt_3,
             lag(oper_result, 1) OVER w AS result_1, lag(oper_result, 2) OVER w AS result_2,
             lag(oper_result, 3) OVER w AS result_3, lag(trans_date, 3) OVER w AS trans_date_3
      FROM stage_transactions
      WINDOW w AS (PARTITION BY business_date, card_num
                   ORDER BY trans_date ASC NULLS LAST, trans_id ASC NULLS LAST,
                            amt ASC NULLS LAST, oper_result ASC NULLS LAST)) l
JOIN owners o ON l.card_num = o.card_num
WHERE l.result_3 = 'SUCCESS' AND l.result_2 = 'REJECT' AND l.result_1 = 'REJECT' AND l.oper_result = 'REJECT'
  AND l.amt_3 > l.amt_2 AND l.amt_2 > l.amt_1 AND l.amt_1 > l.amt
  AND date_diff('second', l.trans_date_3, l.trans_date) <= 1200
