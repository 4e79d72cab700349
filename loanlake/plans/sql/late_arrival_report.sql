-- Rows extracted a week or more after their snapshot date, per date.
WITH d AS (
    SELECT snapshot_date,
           CAST(floor((epoch_us(extract_ts) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay
    FROM lms_loan_daily WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, count(*) AS rows, count(*) FILTER (WHERE delay >= 7) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY snapshot_date
