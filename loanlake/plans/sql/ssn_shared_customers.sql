-- Well-formed SSNs carried by two or more customer ids.
WITH p AS (
    SELECT DISTINCT trim(SSN) AS ssn, Customer_ID FROM features_attributes
    WHERE regexp_full_match(trim(SSN), '[0-9]{3}-[0-9]{2}-[0-9]{4}')
)
SELECT ssn, count(*) AS customers, list_sort(list(Customer_ID)) AS customer_ids
FROM p GROUP BY ssn HAVING count(*) >= 2
