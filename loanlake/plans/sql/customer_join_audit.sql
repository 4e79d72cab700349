-- How the attributes and financials feeds match before the customer join.
WITH a AS (SELECT Customer_ID, snapshot_date, count(*) AS n FROM features_attributes GROUP BY ALL),
f AS (SELECT Customer_ID, snapshot_date, count(*) AS n FROM features_financials GROUP BY ALL),
j AS (
    SELECT a.n AS n_attr, f.n AS n_fin
    FROM a FULL OUTER JOIN f ON a.Customer_ID = f.Customer_ID AND a.snapshot_date = f.snapshot_date
)
SELECT CAST(coalesce(sum(n_attr), 0) AS BIGINT) AS attribute_rows,
       CAST(coalesce(sum(n_fin), 0) AS BIGINT) AS financial_rows,
       CAST(coalesce(sum(n_attr * coalesce(n_fin, 1)), 0) AS BIGINT) AS joined_rows,
       CAST(coalesce(sum(CASE WHEN n_fin IS NULL THEN n_attr END), 0) AS BIGINT) AS unmatched_attribute_rows,
       CAST(coalesce(sum(CASE WHEN n_attr IS NULL THEN n_fin END), 0) AS BIGINT) AS unmatched_financial_rows,
       CAST(coalesce(sum(CASE WHEN n_fin >= 2 THEN n_attr END), 0) AS BIGINT) AS multiplied_attribute_rows
FROM j
