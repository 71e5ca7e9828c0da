-- uses: stage_transactions
SELECT c.business_date, c.card_num, c.transactions, d.day_total
FROM (SELECT business_date, card_num, count(*) AS transactions FROM stage_transactions
      WHERE card_num IS NOT NULL GROUP BY business_date, card_num) c
JOIN (SELECT business_date, count(*) AS day_total FROM stage_transactions GROUP BY business_date) d
  ON c.business_date = d.business_date
WHERE c.transactions * 100 >= d.day_total
