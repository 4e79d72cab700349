-- Repayment behaviour of every borrower at every month with loans on book.
WITH ledger_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01' AND day(snapshot_date) = 1
    ) WHERE rn = 1
),
typed AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
           CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
           CAST(balance AS FLOAT) AS balance, snapshot_date, extract_ts
    FROM ledger_rows
), missed AS (
    SELECT *, installment_num AS mob,
           TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS im
    FROM typed
), filled AS (
    SELECT loan_id, Customer_ID, loan_start_date,
           coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
           coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
           coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
           coalesce(balance, 0) AS balance, snapshot_date, extract_ts,
           coalesce(mob, 0) AS mob, coalesce(im, 0) AS installments_missed
    FROM missed
), dated AS (
    SELECT *, CASE WHEN installments_missed > 0
                   THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM filled
), silver AS (
    SELECT *, CASE WHEN overdue_amt > 0
                   THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                   ELSE 0 END AS dpd
    FROM dated
), c AS (
    SELECT upper(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')) AS customer, * FROM silver WHERE Customer_ID IS NOT NULL
), g AS (
    SELECT customer, snapshot_date, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS balance FROM c GROUP BY 1, 2
), h AS (
    SELECT g.customer, g.snapshot_date, count(DISTINCT c.loan_id) AS loans_to_date,
           max(c.dpd) FILTER (c.snapshot_date > g.snapshot_date - INTERVAL 6 MONTH) AS max_dpd_6m,
           sum(CAST(c.paid_amt AS DOUBLE)) FILTER (c.snapshot_date > g.snapshot_date - INTERVAL 6 MONTH) AS paid,
           sum(CAST(c.due_amt AS DOUBLE)) FILTER (c.snapshot_date > g.snapshot_date - INTERVAL 6 MONTH) AS due,
           max(c.snapshot_date) FILTER (c.dpd >= 30) AS bad
    FROM g JOIN c ON c.customer = g.customer AND c.snapshot_date <= g.snapshot_date GROUP BY 1, 2
)
SELECT g.customer, g.snapshot_date, g.loans, g.balance, loans_to_date, max_dpd_6m, paid / nullif(due, 0) AS paid_share_6m,
       CAST(date_diff('month', bad, g.snapshot_date) AS INTEGER) AS months_since_bad
FROM g JOIN h ON h.customer = g.customer AND h.snapshot_date = g.snapshot_date
