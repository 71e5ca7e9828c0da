-- uses: stage_blacklist, snapshot
SELECT * FROM stage_blacklist WHERE business_date = (SELECT d FROM snapshot)
