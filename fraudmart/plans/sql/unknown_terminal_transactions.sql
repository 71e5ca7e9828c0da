-- uses: stage_transactions, stage_terminals
SELECT t.trans_id, t.business_date, t.card_num, t.terminal
FROM stage_transactions t
WHERE t.oper_result = 'SUCCESS'
  AND NOT EXISTS (SELECT 1 FROM stage_terminals s
                  WHERE s.terminal_id = t.terminal AND s.business_date = t.business_date)
