-- Months of the range with no ledger row dated on their first day.
SELECT CAST(m AS DATE) AS snapshot_date
FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS t(m)
WHERE CAST(m AS DATE) NOT IN (SELECT snapshot_date FROM lms_loan_daily WHERE snapshot_date IS NOT NULL)
