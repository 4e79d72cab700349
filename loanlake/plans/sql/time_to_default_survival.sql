-- Survival against first reaching 30 dpd, by month on book.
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
), ev AS (
    SELECT loan_id, mob AS event FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS rn FROM silver WHERE dpd >= 30
    ) WHERE rn = 1
), loans AS (
    SELECT s.loan_id, max(s.mob) AS last, any_value(e.event) AS event
    FROM silver s LEFT JOIN ev e ON s.loan_id = e.loan_id GROUP BY s.loan_id
), spine AS (
    SELECT CAST(t AS INTEGER) AS mob FROM range(1, (SELECT max(mob) FROM silver) + 1) r(t)
), tab AS (
    SELECT sp.mob,
           (SELECT count(*) FROM loans l WHERE l.last >= sp.mob AND (l.event IS NULL OR l.event >= sp.mob)) AS at_risk,
           (SELECT count(*) FROM loans l WHERE l.event = sp.mob) AS events
    FROM spine sp
), f AS (
    SELECT mob, at_risk, events,
           CASE WHEN at_risk > 0 THEN 1.0 - events / at_risk ELSE 1.0 END AS factor FROM tab
)
SELECT mob, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       CASE WHEN sum(CASE WHEN factor <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(sum(CASE WHEN factor > 0 THEN ln(factor) ELSE 0 END) OVER w) END AS survival
FROM f WINDOW w AS (ORDER BY mob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
