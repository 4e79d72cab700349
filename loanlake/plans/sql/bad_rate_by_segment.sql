-- Label-store bad rate by borrower occupation.
WITH ledger_rows AS (
    SELECT * FROM lms_loan_daily WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01' AND day(snapshot_date) = 1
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
), labels AS (
    SELECT Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label FROM silver WHERE mob = 6
), occ AS (
    SELECT Customer_ID, lower(trim(Occupation)) AS o FROM (
        SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC, Occupation ASC NULLS LAST) AS rn
        FROM features_attributes WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
), occ2 AS (
    SELECT Customer_ID, CASE WHEN o IS NULL OR o = '' OR regexp_full_match(o, '_+') THEN NULL ELSE o END AS occupation
    FROM occ
)
SELECT coalesce(o.occupation, 'unknown') AS occupation, count(*) AS labels, CAST(sum(l.label) AS BIGINT) AS bad,
       sum(l.label) / count(*) AS bad_rate
FROM labels l LEFT JOIN occ2 o ON l.Customer_ID = o.Customer_ID GROUP BY 1
