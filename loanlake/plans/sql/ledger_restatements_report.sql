-- Loan snapshots sent more than once with different values.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts) AS up,
              row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY extract_ts DESC) AS down,
              count(DISTINCT extract_ts) OVER (PARTITION BY loan_id, snapshot_date) AS versions
    FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
)
SELECT loan_id, snapshot_date, max(versions) AS versions, min(extract_ts) AS first_extract_ts,
       max(extract_ts) AS last_extract_ts,
       max(paid_amt) FILTER (WHERE up = 1) AS first_paid_amt, max(paid_amt) FILTER (WHERE down = 1) AS last_paid_amt,
       max(overdue_amt) FILTER (WHERE up = 1) AS first_overdue_amt,
       max(overdue_amt) FILTER (WHERE down = 1) AS last_overdue_amt
FROM r GROUP BY loan_id, snapshot_date HAVING max(versions) >= 2
