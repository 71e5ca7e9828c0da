-- uses: fraud_report, report_history
SELECT event_dt, passport, fio, phone, event_type, count(*) AS missed
FROM (SELECT event_dt, passport, fio, phone, event_type FROM fraud_report
      EXCEPT ALL
      SELECT event_dt, passport, fio, phone, event_type FROM report_history) d
GROUP BY event_dt, passport, fio, phone, event_type
