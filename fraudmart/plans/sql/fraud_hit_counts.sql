-- uses: fraud_report
SELECT event_dt, event_type, count(*) AS hits, count(DISTINCT passport) AS persons
FROM fraud_report GROUP BY event_dt, event_type
