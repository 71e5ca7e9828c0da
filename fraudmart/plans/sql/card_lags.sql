-- uses: stage_transactions
SELECT trans_id, card_num, trans_date, amt, oper_result,
       lag(amt, 1) OVER w AS amt_1, lag(amt, 2) OVER w AS amt_2, lag(amt, 3) OVER w AS amt_3,
       lag(oper_result, 1) OVER w AS result_1, lag(oper_result, 2) OVER w AS result_2,
       lag(oper_result, 3) OVER w AS result_3, lag(trans_date, 3) OVER w AS trans_date_3
FROM stage_transactions
WINDOW w AS (PARTITION BY card_num
             ORDER BY trans_date ASC NULLS LAST, trans_id ASC NULLS LAST, amt ASC NULLS LAST,
                      oper_result ASC NULLS LAST)
