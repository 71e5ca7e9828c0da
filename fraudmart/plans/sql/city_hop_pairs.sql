-- uses: stage_transactions, dim_terminals_build
SELECT trans_id, card_num, trans_date, terminal_city,
       lag(terminal_city) OVER w AS prev_city,
       lag(trans_date) OVER w AS prev_trans_date,
       date_diff('second', lag(trans_date) OVER w, trans_date) AS gap_seconds
FROM (SELECT t.trans_id, t.card_num, t.trans_date, d.terminal_city
      FROM stage_transactions t JOIN dim_terminals_build d ON t.terminal = d.terminal_id
      WHERE t.oper_result = 'SUCCESS') j
WINDOW w AS (PARTITION BY card_num
             ORDER BY trans_date ASC NULLS LAST, trans_id ASC NULLS LAST, terminal_city ASC NULLS LAST)
