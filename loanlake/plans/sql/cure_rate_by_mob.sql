-- Share of loans past 30 dpd at a mob that are current at the next mob.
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
)
, per_mob AS (
    SELECT loan_id, mob, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad,
           max(CASE WHEN dpd = 0 THEN 1 ELSE 0 END) AS cur
    FROM silver GROUP BY loan_id, mob
), j AS (
    SELECT b.mob, n.loan_id IS NOT NULL AS seen, coalesce(n.cur, 0) = 1 AS cured
    FROM per_mob b LEFT JOIN per_mob n ON n.loan_id = b.loan_id AND n.mob = b.mob + 1
    WHERE b.bad = 1
)
SELECT mob, count(*) AS delinquent, count(*) FILTER (WHERE seen) AS observed_next,
       count(*) FILTER (WHERE cured) AS cured,
       CASE WHEN count(*) FILTER (WHERE seen) > 0
            THEN count(*) FILTER (WHERE cured) / count(*) FILTER (WHERE seen) END AS cure_rate
FROM j GROUP BY mob
