-- Months missing inside each loan's run of monthly snapshots.
WITH m AS (
    SELECT DISTINCT loan_id, snapshot_date FROM lms_loan_daily WHERE day(snapshot_date) = 1
), s AS (
    SELECT loan_id, snapshot_date, lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS nxt
    FROM m
), g AS (
    SELECT loan_id, unnest(generate_series(CAST(snapshot_date + INTERVAL 1 MONTH AS TIMESTAMP),
                                           CAST(nxt - INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH)) AS d
    FROM s WHERE nxt > snapshot_date + INTERVAL 1 MONTH
)
SELECT loan_id, CAST(d AS DATE) AS missing_snapshot_date FROM g
