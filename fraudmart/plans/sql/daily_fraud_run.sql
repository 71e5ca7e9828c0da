-- uses: nightly_report
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM nightly_report
WHERE business_date = DATE '2024-03-15'
