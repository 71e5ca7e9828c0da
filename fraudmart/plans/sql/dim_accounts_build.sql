-- uses: stage_accounts
SELECT account_num, valid_to, client, update_dt AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM stage_accounts
