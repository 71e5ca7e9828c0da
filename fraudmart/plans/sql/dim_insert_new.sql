-- uses: dim_cards_build, stage_cards, snapshot
SELECT * FROM dim_cards_build WHERE create_dt < TIMESTAMP '2023-01-01'
UNION ALL
SELECT s.card_num, s.account_num,
       coalesce(s.update_dt, CAST((SELECT d FROM snapshot) + INTERVAL 1 DAY AS TIMESTAMP)),
       CAST(NULL AS TIMESTAMP)
FROM stage_cards s
WHERE NOT EXISTS (SELECT 1 FROM dim_cards_build t
                  WHERE t.create_dt < TIMESTAMP '2023-01-01' AND t.card_num = s.card_num)
