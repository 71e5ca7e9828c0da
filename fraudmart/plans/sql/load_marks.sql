-- uses: stage_cards, stage_accounts, stage_clients
SELECT 'dwh' AS schema_name, 'dim_terminals' AS table_name, TIMESTAMP '1900-01-01' AS max_update_dt
UNION ALL SELECT 'dwh', 'dim_cards', coalesce((SELECT max(update_dt) FROM stage_cards), TIMESTAMP '1900-01-01')
UNION ALL SELECT 'dwh', 'dim_accounts', coalesce((SELECT max(update_dt) FROM stage_accounts), TIMESTAMP '1900-01-01')
UNION ALL SELECT 'dwh', 'dim_clients', coalesce((SELECT max(update_dt) FROM stage_clients), TIMESTAMP '1900-01-01')
