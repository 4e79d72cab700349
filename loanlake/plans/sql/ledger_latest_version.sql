-- One row per loan and snapshot date: the latest extract.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT loan_id, snapshot_date, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, extract_ts FROM latest
