-- Balance expected to fall 90 days past due within a year, from default rates known by each month.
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
), bad AS (
    SELECT loan_id, snapshot_date FROM silver WHERE dpd >= 90
), d AS (
    SELECT loan_id, snapshot_date, balance, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd < 1 THEN 'current' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket,
           EXISTS (SELECT 1 FROM bad WHERE bad.loan_id = silver.loan_id AND bad.snapshot_date >= silver.snapshot_date
                   AND bad.snapshot_date <= silver.snapshot_date + INTERVAL 12 MONTH) AS defaults
    FROM silver
), g AS (
    SELECT snapshot_date, bucket, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS balance, count(*) FILTER (defaults) AS bad FROM d GROUP BY 1, 2
), e AS (
    SELECT g.snapshot_date, g.bucket, g.loans, g.balance, CAST(coalesce(sum(o.loans), 0) AS BIGINT) AS observed,
           sum(o.bad) / nullif(sum(o.loans), 0) AS default_rate
    FROM g LEFT JOIN g o ON o.bucket = g.bucket AND o.snapshot_date <= g.snapshot_date - INTERVAL 12 MONTH
    GROUP BY 1, 2, 3, 4
)
SELECT snapshot_date, bucket, loans, balance, observed, default_rate, balance * default_rate AS expected_default_balance FROM e
