-- New loans per start month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS rn
        FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) AS rn2 FROM latest
    ) WHERE rn2 = 1 AND loan_start_date IS NOT NULL
)
SELECT loan_start_date, count(DISTINCT loan_id) AS loans, sum(loan_amt) AS principal, avg(tenure) AS avg_tenure
FROM last GROUP BY loan_start_date
