-- Attributes with Age scrubbed to a whole number.
WITH attrs AS (
    SELECT Customer_ID, Name, TRY_CAST(trunc(TRY_CAST(trim(translate(Age, '_-', '')) AS DOUBLE)) AS INTEGER) AS Age,
           SSN, Occupation, snapshot_date
    FROM features_attributes
)
SELECT * FROM attrs
