-- uses: stage_transactions
SELECT trans_id, trans_date, business_date,
       CAST(date_diff('day', CAST(trans_date AS DATE), business_date) AS INTEGER) AS days_late
FROM stage_transactions
WHERE trans_date IS NOT NULL AND CAST(trans_date AS DATE) < business_date
