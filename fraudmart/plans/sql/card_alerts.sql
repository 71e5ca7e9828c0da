-- uses: stage_transactions, stage_terminals
-- City hops ('3') and amount probing ('4') over all transactions, each counted once; no owners.
WITH known AS (
    SELECT * FROM stage_transactions
    WHERE card_num IS NOT NULL AND trans_date >= business_date - INTERVAL 3 DAY
    QUALIFY row_number() OVER (PARTITION BY trans_id, trans_date, card_num ORDER BY business_date) = 1
), hops AS (
    SELECT t.*, d.terminal_city,
           lag(d.terminal_city) OVER w AS prev_city, lag(t.trans_date) OVER w AS prev_date
    FROM known t JOIN stage_terminals d ON t.terminal = d.terminal_id AND t.business_date = d.business_date
    WHERE t.oper_result = 'SUCCESS'
    WINDOW w AS (PARTITION BY t.card_num ORDER BY t.trans_date, t.trans_id, d.terminal_city NULLS LAST)
), probes AS (
    SELECT *, lag(trans_date, 3) OVER w AS first_date,
           lag(oper_result, 3) OVER w || ',' || lag(oper_result, 2) OVER w || ','
               || lag(oper_result, 1) OVER w || ',' || oper_result AS results,
           lag(amt, 3) OVER w > lag(amt, 2) OVER w AND lag(amt, 2) OVER w > lag(amt, 1) OVER w
               AND lag(amt, 1) OVER w > amt AS falls
    FROM known WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
SELECT DISTINCT '3' AS event_type, trans_id, card_num, trans_date AS event_ts, amt, terminal
FROM hops
WHERE prev_city <> terminal_city AND date_diff('second', prev_date, trans_date) < 3600
UNION ALL
SELECT '4', trans_id, card_num, trans_date, amt, terminal
FROM probes
WHERE results = 'SUCCESS,REJECT,REJECT,REJECT' AND falls
  AND date_diff('second', first_date, trans_date) <= 1200
