-- uses: stage_transactions, dim_cards_build, dim_accounts_build, owners
SELECT t.trans_id, t.business_date, t.card_num,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_cards_build c WHERE c.card_num = t.card_num) THEN 'card'
            WHEN NOT EXISTS (SELECT 1 FROM dim_cards_build c
                             JOIN dim_accounts_build a ON c.account_num = a.account_num
                             WHERE c.card_num = t.card_num) THEN 'account'
            ELSE 'client' END AS missing
FROM stage_transactions t
WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.card_num = t.card_num)
