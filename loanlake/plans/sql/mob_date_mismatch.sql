-- Rows whose instalment number differs from months since the loan's start.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
), m AS (
    SELECT loan_id, snapshot_date, loan_start_date, installment_num,
           CAST((year(snapshot_date) - year(loan_start_date)) * 12 + month(snapshot_date) - month(loan_start_date) AS INTEGER) AS months_since_start
    FROM latest WHERE loan_start_date IS NOT NULL
)
SELECT * FROM m WHERE installment_num <> months_since_start
