-- Ledger rows dated exactly on a first-of-month date of 2023-01 .. 2025-12, unchanged.
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt,
       paid_amt, overdue_amt, balance, snapshot_date, extract_ts
FROM lms_loan_daily
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01' AND day(snapshot_date) = 1
