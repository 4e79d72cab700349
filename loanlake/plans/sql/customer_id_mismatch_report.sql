-- Ledger customer ids absent from the attributes feed.
WITH ids AS (
    SELECT Customer_ID, count(*) AS ledger_rows FROM lms_loan_daily WHERE Customer_ID IS NOT NULL GROUP BY 1
), known AS (
    SELECT DISTINCT Customer_ID FROM features_attributes WHERE Customer_ID IS NOT NULL
), norm AS (
    SELECT DISTINCT upper(trim(Customer_ID)) AS k FROM known
)
SELECT i.Customer_ID, i.ledger_rows,
       coalesce(upper(trim(i.Customer_ID)) IN (SELECT k FROM norm), false) AS match_after_normalising
FROM ids i WHERE i.Customer_ID NOT IN (SELECT Customer_ID FROM known)
