-- uses: stage_cards, snapshot
SELECT card_num, account_num,
       coalesce(update_dt, CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS TIMESTAMP)) AS create_dt,
       CAST(NULL AS TIMESTAMP) AS update_dt
FROM stage_cards
