-- Versions of each customer's cleaned attributes with validity intervals.
WITH attrs AS (
    SELECT Customer_ID, Name, TRY_CAST(trunc(TRY_CAST(trim(translate(Age, '_-', '')) AS DOUBLE)) AS INTEGER) AS Age,
           SSN, Occupation, snapshot_date
    FROM features_attributes WHERE snapshot_date IS NOT NULL
), daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date
                                     ORDER BY Age DESC NULLS LAST, Name ASC NULLS FIRST, SSN ASC NULLS FIRST,
                                              Occupation ASC NULLS FIRST) AS rn
        FROM attrs
    ) WHERE rn = 1
), marked AS (
    SELECT *, lag(snapshot_date) OVER w IS NULL
              OR Name IS DISTINCT FROM lag(Name) OVER w OR Age IS DISTINCT FROM lag(Age) OVER w
              OR SSN IS DISTINCT FROM lag(SSN) OVER w OR Occupation IS DISTINCT FROM lag(Occupation) OVER w AS opens
    FROM daily WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date)
), opened AS (
    SELECT * FROM marked WHERE opens
)
SELECT Customer_ID, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date) IS NULL AS is_current,
       Name, Age, SSN, Occupation
FROM opened
