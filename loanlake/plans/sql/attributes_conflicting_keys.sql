-- Customer snapshots sent more than once with different values.
WITH d AS (
    SELECT Customer_ID, Name, Age, SSN, Occupation, snapshot_date, count(*) AS n
    FROM features_attributes GROUP BY ALL
)
SELECT Customer_ID, snapshot_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       coalesce(list_sort(list(DISTINCT Age) FILTER (WHERE Age IS NOT NULL)), []) AS ages
FROM d GROUP BY Customer_ID, snapshot_date HAVING count(*) >= 2
