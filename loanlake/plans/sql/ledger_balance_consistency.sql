-- Snapshots whose balance or overdue amount disagrees with the payment history.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
), rows AS (
    SELECT * FROM latest WHERE day(snapshot_date) = 1
), sums AS (
    SELECT loan_id, snapshot_date, loan_amt, balance, overdue_amt,
           max(CASE WHEN loan_amt IS NULL OR due_amt IS NULL OR paid_amt IS NULL THEN 1 ELSE 0 END)
               OVER (PARTITION BY loan_id) AS has_null,
           sum(due_amt) OVER (PARTITION BY loan_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due,
           sum(paid_amt) OVER (PARTITION BY loan_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_paid
    FROM rows
), e AS (
    SELECT loan_id, snapshot_date, balance, round(greatest(loan_amt - cum_paid, 0.0), 2) AS expected_balance,
           overdue_amt, round(cum_due - cum_paid, 2) AS expected_overdue
    FROM sums WHERE has_null = 0
)
SELECT * FROM e
WHERE (balance IS NOT NULL AND abs(balance - expected_balance) > 0.01)
   OR (overdue_amt IS NOT NULL AND abs(overdue_amt - expected_overdue) > 0.01)
