-- Per label month (30 dpd at mob 6): labels on the ledger as first sent against the latest extracts.
WITH ledger_rows_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts ASC) AS rn
        FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01' AND day(snapshot_date) = 1
    ) WHERE rn = 1
),
typed_first AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
           CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
           CAST(balance AS FLOAT) AS balance, snapshot_date, extract_ts
    FROM ledger_rows_first
), missed_first AS (
    SELECT *, installment_num AS mob,
           TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS im
    FROM typed_first
), filled_first AS (
    SELECT loan_id, Customer_ID, loan_start_date,
           coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
           coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
           coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
           coalesce(balance, 0) AS balance, snapshot_date, extract_ts,
           coalesce(mob, 0) AS mob, coalesce(im, 0) AS installments_missed
    FROM missed_first
), dated_first AS (
    SELECT *, CASE WHEN installments_missed > 0
                   THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM filled_first
), silver_first AS (
    SELECT *, CASE WHEN overdue_amt > 0
                   THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                   ELSE 0 END AS dpd
    FROM dated_first
),
ledger_rows_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01' AND day(snapshot_date) = 1
    ) WHERE rn = 1
),
typed_latest AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
           CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
           CAST(balance AS FLOAT) AS balance, snapshot_date, extract_ts
    FROM ledger_rows_latest
), missed_latest AS (
    SELECT *, installment_num AS mob,
           TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS im
    FROM typed_latest
), filled_latest AS (
    SELECT loan_id, Customer_ID, loan_start_date,
           coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
           coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
           coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
           coalesce(balance, 0) AS balance, snapshot_date, extract_ts,
           coalesce(mob, 0) AS mob, coalesce(im, 0) AS installments_missed
    FROM missed_latest
), dated_latest AS (
    SELECT *, CASE WHEN installments_missed > 0
                   THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM filled_latest
), silver_latest AS (
    SELECT *, CASE WHEN overdue_amt > 0
                   THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                   ELSE 0 END AS dpd
    FROM dated_latest
),
lf AS (SELECT loan_id, snapshot_date, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label FROM silver_first WHERE mob = 6),
ll AS (SELECT loan_id, snapshot_date, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label FROM silver_latest WHERE mob = 6),
j AS (
    SELECT coalesce(lf.snapshot_date, ll.snapshot_date) AS snapshot_date, lf.label AS f, ll.label AS l
    FROM lf FULL OUTER JOIN ll ON lf.loan_id = ll.loan_id AND lf.snapshot_date = ll.snapshot_date
)
SELECT snapshot_date, count(f) AS labels_first_sent, count(l) AS labels_latest,
       count(*) FILTER (WHERE f IS DISTINCT FROM l) AS changed,
       count(*) FILTER (WHERE f = 1) AS bad_first_sent, count(*) FILTER (WHERE l = 1) AS bad_latest
FROM j GROUP BY 1
